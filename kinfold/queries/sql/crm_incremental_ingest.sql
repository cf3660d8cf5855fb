WITH seen AS (
    SELECT *, IF(@utc_day(fetched_at) < DATE '2026-01-01', 1, 2) AS run_no FROM crm_versions
    WHERE @utc_day(modified_at) >= DATE '2026-01-01' - 3650
)
SELECT fetch_id, feed, object_id, run_no, created_at, modified_at, archived
FROM seen
WHERE run_no = 1 OR NOT EXISTS (
    SELECT 1 FROM seen earlier
    WHERE earlier.run_no = 1 AND earlier.feed = seen.feed AND earlier.modified_at > seen.modified_at)
