SELECT year, region_id, weight,
       (sum(weight) OVER in_year - weight)::BIGINT AS lower_bound,
       (sum(weight) OVER in_year)::BIGINT AS upper_bound,
       (sum(weight) OVER (PARTITION BY year))::BIGINT AS total,
       (sum(weight) OVER overall - weight)::BIGINT AS overall_lower,
       (sum(weight) OVER overall)::BIGINT AS overall_upper
FROM usable_weights
WINDOW in_year AS (PARTITION BY year ORDER BY region_id), overall AS (ORDER BY year, region_id)
