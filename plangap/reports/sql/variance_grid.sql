SELECT area, unit_id, unit,
       max(pct) FILTER (month = 1) AS pct_jan, max(pct) FILTER (month = 2) AS pct_feb,
       max(pct) FILTER (month = 3) AS pct_mar, max(pct) FILTER (month = 4) AS pct_apr,
       max(pct) FILTER (month = 5) AS pct_may, max(pct) FILTER (month = 6) AS pct_jun,
       max(pct) FILTER (month = 7) AS pct_jul, max(pct) FILTER (month = 8) AS pct_aug,
       max(pct) FILTER (month = 9) AS pct_sep, max(pct) FILTER (month = 10) AS pct_oct,
       max(pct) FILTER (month = 11) AS pct_nov, max(pct) FILTER (month = 12) AS pct_dec
FROM cells WHERE month BETWEEN 1 AND 12 GROUP BY area, unit_id, unit
