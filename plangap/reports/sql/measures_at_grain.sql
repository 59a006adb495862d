WITH placed AS (
    SELECT *, unnest([false, false, true, true]) AS by_unit,
           unnest([false, true, false, true]) AS by_month
    FROM both_sides WHERE year = 2025
),
sums AS (
    SELECT if(by_unit, if(area = 'Revenue', 'region', 'department'), NULL) AS kind,
           if(by_unit, unit_id, NULL) AS member, if(by_month, month, NULL) AS period,
           coalesce(sum(budget) FILTER (area = 'Revenue'), if(kind = 'department', NULL, 0)) AS br,
           coalesce(sum(actual) FILTER (area = 'Revenue'), if(kind = 'department', NULL, 0)) AS ar,
           coalesce(sum(budget) FILTER (area = 'OpEx'), if(kind = 'region', NULL, 0)) AS bo,
           coalesce(sum(actual) FILTER (area = 'OpEx'), if(kind = 'region', NULL, 0)) AS ao
    FROM placed GROUP BY kind, member, period
)
SELECT coalesce(nullif(concat_ws('_', kind, if(period IS NULL, NULL, 'month')), ''), 'total')
       AS grain,
       member AS unit_id, period AS month,
       br AS budget_revenue, ar AS actual_revenue, ar - br AS revenue_variance,
       if(br = 0, 0, (10000 * (ar - br)) / (100 * br)) AS revenue_variance_pct,
       CASE WHEN abs(revenue_variance_pct) > 10 THEN 'FLAG' WHEN br IS NOT NULL THEN '' END
           AS revenue_flag,
       bo AS budget_opex, ao AS actual_opex, ao - bo AS opex_variance,
       if(bo = 0, 0, (10000 * (ao - bo)) / (100 * bo)) AS opex_variance_pct,
       CASE WHEN opex_variance_pct > 5 THEN 'OVERSPEND'
       WHEN opex_variance_pct < -5 THEN 'UNDERSPEND'
            WHEN bo IS NOT NULL THEN '' END AS opex_flag,
       revenue_variance - opex_variance AS net_variance
FROM sums
