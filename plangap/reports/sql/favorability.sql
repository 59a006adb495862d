SELECT area, unit_id, month, polarity * (actual - budget) AS favorable_variance,
       favorable_variance >= 0 AS is_favorable,
       if(abs(pct) > tolerance, if(is_favorable, 'green', 'red'), 'yellow') AS status
FROM cells
