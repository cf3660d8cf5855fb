SELECT workspace, @utc_day(exported_at) AS export_date, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (exported_at > created_at + INTERVAL 24 HOUR) AS late_rows
FROM mail_metrics GROUP BY ALL
