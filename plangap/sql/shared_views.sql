-- Views that the cross-check queries of all packages share. They are written the plain way, with
-- separate sums and joins, and keep amounts in whole cents where a quotient must be exact.
WITH sales AS (
    SELECT *, year(sale_date)::INT AS year, month(sale_date)::INT AS month
    FROM (
        SELECT *, TRY(make_date(date_key // 10000, date_key // 100 % 100, date_key % 100))
               AS sale_date
        FROM fact_sales
    )
    WHERE year(sale_date) BETWEEN 1 AND 9999
),
two_years_of_sales AS (
    SELECT * FROM sales WHERE year IN (2024, 2025)
),
units AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, region_name AS unit, NULL AS cost_center,
           1 AS polarity, 10 AS tolerance
    FROM dim_region
    UNION ALL
    SELECT 'OpEx', department_id, department_name, cost_center, -1, 5 FROM dim_department
),
planned AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, year, month,
           sum(budgeted_revenue) AS budget, count(*) AS n_plan_rows
    FROM budget_revenue GROUP BY ALL
    UNION ALL
    SELECT 'OpEx', department_id, year, month, sum(budgeted_amount), count(*)
    FROM budget_opex GROUP BY ALL
),
booked AS (
    SELECT 'Revenue' AS area, region_id AS unit_id, year, month,
           sum(net_revenue) AS actual, count(*) AS n_lines
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'OpEx', department_id, year, month, sum(actual_amount), count(*)
    FROM actual_opex GROUP BY ALL
),
both_sides AS (
    SELECT * FROM planned FULL JOIN booked USING (area, unit_id, year, month)
),
cells_of_all_years AS (
    SELECT *, (100 * budget)::HUGEINT AS budget_cents,
           (100 * (actual - budget))::HUGEINT AS gap_cents,
           100 * gap_cents / nullif(budget_cents, 0) AS pct
    FROM (
        SELECT * REPLACE (coalesce(actual, 0) AS actual, coalesce(n_lines, 0) AS n_lines)
        FROM both_sides JOIN units USING (area, unit_id)
        WHERE n_plan_rows > 0 AND (area = 'Revenue' OR both_sides.n_lines > 0)
    )
),
cells AS (
    SELECT *, round(10000 * gap_cents // nullif(budget_cents, 0), -1) / 100 AS shown_pct
    FROM cells_of_all_years WHERE year = 2025
),
unit_years AS (
    SELECT *, (100 * budget)::HUGEINT AS budget_cents,
           (100 * (actual - budget))::HUGEINT AS gap_cents,
           100 * gap_cents / nullif(budget_cents, 0) AS pct,
           round(10000 * gap_cents // nullif(budget_cents, 0), -1) / 100 AS shown_pct
    FROM (SELECT area, unit_id, sum(budget) AS budget FROM planned WHERE year = 2025 GROUP BY ALL)
    JOIN (SELECT area, unit_id, sum(actual) AS actual FROM booked WHERE year = 2025 GROUP BY ALL)
        USING (area, unit_id)
    JOIN units USING (area, unit_id)
),
extracts AS (
    SELECT area, 'monthly' AS grain, unit, NULL AS cost_center, month, budget, actual FROM cells
    UNION ALL
    SELECT area, 'annual', unit, cost_center, NULL, budget, actual FROM unit_years
),
current_assumptions AS (
    SELECT * FROM opex_assumptions WHERE year = 2025
    QUALIFY assumption_id = max(assumption_id) OVER (PARTITION BY department_id)
),
derived_revenue_plan AS (
    SELECT region_id, 2025 AS year, month, round(1.10 * sum(net_revenue), 2) AS budgeted_revenue
    FROM sales WHERE sales.year = 2024 GROUP BY region_id, month
),
derived_opex_plan AS (
    SELECT department_id, year, month,
           base_amount + month * coalesce(monthly_slope, 0)
           + CASE WHEN month >= step_month THEN coalesce(step_amount, 0)
           ELSE 0 END AS budgeted_amount
    FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM current_assumptions)
),
scenario_rules AS (
    SELECT department_id AS owner, unnest(scenarios) AS entry,
           generate_subscripts(scenarios, 1) AS place
    FROM current_assumptions
),
scenario_plans AS (
    SELECT scenario, unit_id AS department_id, month, budget, place IS NOT NULL AS is_covered,
           coalesce(round(budget * (entry.factor + coalesce(entry.drift, 0) * month), 2), budget)
               AS scenario_amount
    FROM (
        SELECT unnest(['savings', 'peak', 'inflation']) AS scenario, unit_id, month, budget
        FROM planned WHERE area = 'OpEx' AND year = 2025
    )
    LEFT JOIN scenario_rules
        ON owner = unit_id AND entry.factor IS NOT NULL
        AND lower(entry.scenario) = scenario AND strlen(entry.scenario) = strlen(scenario)
        AND month BETWEEN entry.first_month AND entry.last_month
    QUALIFY row_number() OVER (PARTITION BY scenario, unit_id, month ORDER BY place) = 1
),
checked_events AS (
    SELECT *,
           TRY(make_date(year, month, day_of_month)) AS sale_date,
           CASE
               WHEN transaction_id IS NULL OR region_id IS NULL OR quantity IS NULL
                   THEN 'missing_field'
               WHEN sale_date IS NULL OR year NOT IN (2024, 2025) THEN 'bad_date'
               WHEN product_name IS NULL THEN 'unknown_product'
               WHEN coalesce(discount_rate, 0) NOT BETWEEN 0 AND 1 THEN 'bad_discount'
               ELSE 'ok'
           END AS status
    FROM (SELECT DISTINCT * FROM sales_feed) LEFT JOIN dim_product USING (product_id)
),
priced_events AS (
    SELECT event_id, strftime(sale_date, '%Y%m%d')::INT AS date_key, unit_price, unit_cost,
           quantity * unit_price::DECIMAL(28, 2) AS gross_revenue,
           round(gross_revenue * coalesce(discount_rate, 0), 2) AS discount_amt,
           gross_revenue - discount_amt AS net_revenue,
           quantity * unit_cost::DECIMAL(28, 2) AS total_cost,
           net_revenue - total_cost AS gross_profit
    FROM checked_events WHERE status = 'ok'
),
deciding_events AS (
    SELECT transaction_id, event_id, is_void IS TRUE AS is_void, date_key, product_id, region_id,
           quantity, net_revenue
    FROM checked_events LEFT JOIN priced_events USING (event_id)
    WHERE status = 'ok' OR (is_void AND transaction_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, event_id DESC) = 1
),
upload_fields AS (
    SELECT line_id, received_at,
           [regexp_replace(trim(f, ' ' || chr(13)), '^"(.*)"$', '\1')
            FOR f IN string_split(raw_line, ',')] AS fields
    FROM budget_uploads WHERE line_no <> 1
),
valid_uploads AS (
    SELECT line_id, received_at,
           TRY_CAST(fields[1] AS BIGINT) AS budget_id,
           TRY_CAST(fields[2] AS BIGINT) AS department_id,
           TRY_CAST(fields[3] AS INT) AS year, TRY_CAST(fields[4] AS INT) AS month,
           TRY_CAST(fields[5] AS DECIMAL(18, 2)) AS budgeted_amount
    FROM upload_fields
    WHERE len(fields) = 5
      AND regexp_full_match(fields[1], '[0-9]{1,18}')
      AND regexp_full_match(fields[2], '[0-9]{1,18}')
      AND regexp_full_match(fields[3], '[0-9]{4}')
      AND regexp_full_match(fields[4], '[0-9]{1,2}') AND month BETWEEN 1 AND 12
      AND regexp_full_match(fields[5], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
),
usable_weights AS (
    SELECT year, region_id, sum(weight)::BIGINT AS weight FROM region_weights
    WHERE year IS NOT NULL AND region_id IS NOT NULL AND region_weights.weight >= 0 GROUP BY ALL
)
