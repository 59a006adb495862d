WITH banded AS (
    SELECT *, length((budget_cents // 100)::VARCHAR)::INT AS size_band
    FROM cells_of_all_years WHERE budget > 0
),
learned AS (
    SELECT area, size_band, ceil(abs(pct))::BIGINT AS learned FROM banded WHERE year = 2024
    WINDOW band AS (PARTITION BY area, size_band)
    QUALIFY row_number() OVER (band ORDER BY abs(pct)) = (9 * count(*) OVER band + 9) // 10
)
SELECT area, unit_id, month, size_band, coalesce(learned, tolerance) AS threshold,
       abs(pct) > threshold AS is_flagged
FROM banded LEFT JOIN learned USING (area, size_band) WHERE year = 2025
