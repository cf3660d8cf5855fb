SELECT *, coalesce(100 * opened / nullif(delivered, 0), 0) AS open_rate,
       coalesce(100 * clicked / nullif(delivered, 0), 0) AS click_rate,
       coalesce(100 * bounced / nullif(sent, 0), 0) AS bounce_rate
FROM (
    SELECT IF(grouping(campaign_name) = 1, 'total', 'campaign') AS scope, campaign_name,
           coalesce(sum(COLUMNS('^(sent|delivered|opened|clicked|bounced)$')), 0)::BIGINT
    FROM flagged_deliveries GROUP BY ROLLUP (campaign_name))
