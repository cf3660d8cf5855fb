WITH monthly AS (
    SELECT m::DATE AS month_start, coalesce(sum(share), 0) AS mrr,
           coalesce(sum(share) FILTER (length_in_months >= 12), 0) AS annual_mrr,
           count(DISTINCT email) AS active_members,
           (SELECT count(*) FROM (
                SELECT email FROM covered_months b WHERE b.month_start = m - INTERVAL 1 MONTH
                EXCEPT SELECT email FROM covered_months c WHERE c.month_start = m)
           ) AS churned_members
    FROM generate_series(TIMESTAMP '2020-12-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(m)
    LEFT JOIN covered_months ON covered_months.month_start = m
    GROUP BY m
)
SELECT *, 100 * churned_members / nullif(lag(active_members) OVER in_time, 0) AS churn_pct,
       round(100 * (mrr - lag(mrr) OVER in_time) / nullif(lag(mrr) OVER in_time, 0), 4)
           AS mrr_growth_pct
FROM monthly WINDOW in_time AS (ORDER BY month_start)
QUALIFY month_start >= DATE '2021-01-01'
