WITH plan AS (
    SELECT region_id, month FROM budget_revenue WHERE year = 2025
),
placed AS (
    SELECT f.net_revenue,
           CASE
               WHEN s.year IS NULL THEN 'outside_calendar'
               WHEN s.year = 2024 THEN 'other_year'
               WHEN f.region_id NOT IN (SELECT region_id FROM dim_region) THEN 'unknown_region'
               WHEN f.region_id NOT IN (SELECT region_id FROM plan) THEN 'unplanned_region'
               WHEN NOT EXISTS (FROM plan WHERE plan.region_id = f.region_id
                   AND plan.month = s.month)
                   THEN 'unplanned_month'
               ELSE 'reported'
           END AS bucket
    FROM fact_sales f LEFT JOIN two_years_of_sales s USING (transaction_id)
)
SELECT bucket, count(net_revenue) AS n_lines, coalesce(sum(net_revenue), 0) AS amount
FROM unnest(['outside_calendar', 'other_year', 'unknown_region', 'unplanned_region',
             'unplanned_month', 'reported']) AS buckets(bucket)
LEFT JOIN placed USING (bucket) GROUP BY bucket
