WITH months AS (
    SELECT area, unit_id, unit, month, polarity,
           coalesce(budget, 0) AS budget, coalesce(actual, 0) AS actual
    FROM both_sides JOIN units USING (area, unit_id) WHERE year = 2025
),
worst AS (
    SELECT area, unit_id FROM months GROUP BY area, unit_id
    QUALIFY row_number() OVER (PARTITION BY area
        ORDER BY sum(polarity * (actual - budget)), unit_id) = 1
)
SELECT area, unit_id, unit, month, budget, actual,
       if(budget = 0, 0, 100 * (actual - budget) / budget) AS variance_pct
FROM months JOIN worst USING (area, unit_id)
