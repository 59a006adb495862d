WITH months AS (
    SELECT 12 * year + month AS period, sum(net_revenue) AS company
    FROM two_years_of_sales GROUP BY ALL HAVING company > 0
),
regional AS (
    SELECT region_id, 12 * year + month AS period, sum(net_revenue) AS revenue
    FROM two_years_of_sales JOIN dim_region USING (region_id) GROUP BY ALL
),
regions AS (
    SELECT DISTINCT region_id FROM regional
),
shares AS (
    SELECT region_id, period,
           (10000 * coalesce(revenue, 0))::HUGEINT / (100 * company)::HUGEINT AS share
    FROM regions CROSS JOIN months LEFT JOIN regional USING (region_id, period)
),
trends AS (
    SELECT region_id, sum(sign(late.share - early.share)) AS score,
           median((late.share - early.share) / (late.period - early.period)) AS share_slope
    FROM shares AS early JOIN shares AS late USING (region_id)
    WHERE early.period < late.period GROUP BY region_id
)
SELECT region_id, coalesce(score, 0)::INT AS trend_score, share_slope,
       CASE WHEN score < -bound THEN 'softening' WHEN score > bound THEN 'gaining'
       ELSE 'steady' END AS trend
FROM regions LEFT JOIN trends USING (region_id),
     (SELECT count(*) AS n, 1.96 * sqrt(n * (n - 1) * (2 * n + 5) / 18) AS bound FROM months)
