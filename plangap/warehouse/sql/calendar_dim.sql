WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS d
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS series(d)
)
SELECT date_key, d AS full_date, day(d)::INT AS day, month(d)::INT AS month,
       monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
       year(d)::INT AS fiscal_year, strftime(d, '%Y-%m') AS year_month,
       (day(d + 1) = 1)::INT AS is_month_end, count(transaction_id) AS n_lines
FROM days LEFT JOIN fact_sales USING (date_key) GROUP BY date_key, d
