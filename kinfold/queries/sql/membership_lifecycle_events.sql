WITH covered AS (SELECT DISTINCT email, month_start FROM covered_months),
carried AS (SELECT email, (month_start + INTERVAL 1 MONTH)::DATE AS month_start FROM covered)
SELECT * FROM (
    SELECT *, IF(row_number() OVER (PARTITION BY email ORDER BY month_start) = 1,
                 'started', 'reactivated') AS lifecycle_event
    FROM (FROM covered EXCEPT FROM carried)
    UNION ALL
    SELECT *, 'churned' FROM (FROM carried EXCEPT FROM covered))
WHERE month_start <= DATE '2026-06-15'
