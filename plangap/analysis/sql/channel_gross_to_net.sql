SELECT channel_id, year, month, channel_name,
       CASE WHEN channel_name IS NOT NULL THEN 'known' WHEN channel_id IS NULL THEN 'missing'
       ELSE 'unknown' END AS channel_status,
       count(*) AS n_lines,
       sum(if(quantity < 0, 0, gross_revenue)) AS gross_sales,
       -sum(if(quantity < 0, gross_revenue, 0)) AS gross_returns,
       sum(discount_amt) AS discounts,
       sum(s.net_revenue) - sum(gross_revenue) + sum(discount_amt) AS unexplained,
       sum(s.net_revenue) AS net_revenue
FROM two_years_of_sales AS s
LEFT JOIN (VALUES (1, 'store'), (2, 'web'), (3, 'phone'), (4, 'trade'))
    AS channels(channel_id, channel_name) USING (channel_id)
GROUP BY channel_id, year, month, channel_name
