WITH tokenized AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(replace(csv_text, chr(0), ''), '^\x{feff}', '') || chr(10),
        '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS tokens
    FROM export_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM tokenized
), numbered AS (
    SELECT file_id, n, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
), lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
           list(nullif(@trimmed(IF(prefix(raw, '"'), replace(raw[2:-2], '""', '"'), raw)), '')
                ORDER BY n) AS texts
    FROM numbered GROUP BY file_id, line HAVING count(*) > 1 OR max(raw) <> ''
)
SELECT f.file_id, f.file_kind, f.source_store, f.received_at, r.record_no,
       len(r.texts) < len(h.texts) AS is_short,
       map(h.texts, [
           IF(f.file_kind = 'app' AND cell IN ('None', 'nan'), NULL, cell)
           FOR cell IN list_resize(r.texts, len(h.texts))]) AS cells
FROM export_files f
JOIN lines h ON h.file_id = f.file_id AND h.record_no = 0
JOIN lines r ON r.file_id = f.file_id AND r.record_no > 0
