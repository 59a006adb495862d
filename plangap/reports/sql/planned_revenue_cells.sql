SELECT unit_id AS region_id, year, month, budget, coalesce(actual, 0) AS actual
FROM planned LEFT JOIN booked USING (area, unit_id, year, month) WHERE area = 'Revenue'
