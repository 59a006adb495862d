WITH placed AS (
    SELECT country, net_revenue,
           make_timestamp(epoch_us(posted_at))::DATE + unnest(range(7))::INT AS last_day
    FROM fact_sales LEFT JOIN dim_region USING (region_id)
)
SELECT country, last_day, count(*) AS n_lines, sum(net_revenue) AS revenue FROM placed GROUP BY ALL
