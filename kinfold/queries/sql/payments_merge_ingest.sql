WITH seen AS (
    SELECT *, @utc_day(fetched_at) < DATE '2026-01-01' AS in_first_run FROM payment_versions
    WHERE epoch(created_at) >= 946684800
)
SELECT * EXCLUDE (fetch_id, fetched_at, in_first_run)
FROM seen
WHERE in_first_run OR created_at >= ALL (SELECT created_at FROM seen WHERE in_first_run)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
