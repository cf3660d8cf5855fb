WITH counted AS (
    SELECT company_uuid, date_trunc('quarter', h.as_of_date)::DATE AS quarter_start,
           last(h.employee_count_number ORDER BY h.as_of_date, h.employee_count_number)
               AS employee_count
    FROM company_master, unnest(headcounts) t(h)
    WHERE h.as_of_date IS NOT NULL AND h.employee_count_number IS NOT NULL GROUP BY ALL
)
SELECT q.*, p.employee_count AS previous_count,
       100 * (q.employee_count - previous_count) / nullif(previous_count, 0) AS growth_pct,
       CASE WHEN q.employee_count > 1000 THEN '1000+' WHEN q.employee_count > 200 THEN '201-1000'
            WHEN q.employee_count > 50 THEN '51-200' WHEN q.employee_count > 10 THEN '11-50'
            WHEN q.employee_count > 0 THEN '1-10' END AS employee_bucket
FROM counted q
LEFT JOIN counted p
  ON p.company_uuid = q.company_uuid AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
