SELECT row_number() OVER (ORDER BY abs(pct) DESC, area = 'OpEx', unit_id, month)::INT AS position,
       area, unit_id, unit, month, pct AS variance_pct, polarity * gap_cents >= 0 AS is_favorable
FROM cells WHERE budget <> 0
ORDER BY position LIMIT 10
