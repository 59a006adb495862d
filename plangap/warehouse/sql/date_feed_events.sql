SELECT event_id, year, month, day_of_month,
       if(year BETWEEN 1 AND 9999, TRY_CAST(strftime(sale_date, '%Y%m%d') AS INT), NULL) AS date_key
FROM checked_events
