WITH members AS (
    SELECT unnest(['region', 'product', 'channel']) AS dimension,
           unnest([region_id, product_id, channel_id]) AS member_id, year, net_revenue, gross_profit
    FROM two_years_of_sales
),
sums AS (
    SELECT dimension, year, member_id, sum(net_revenue) AS revenue,
           sum(gross_profit) AS gross_profit
    FROM members GROUP BY ALL
)
SELECT *, 100 * gross_profit / nullif(revenue, 0) AS margin_pct,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY dimension, year), 0) AS share_pct
FROM sums
