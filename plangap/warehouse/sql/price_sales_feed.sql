SELECT event_id, transaction_id, status, p.* EXCLUDE (event_id)
FROM checked_events LEFT JOIN priced_events p USING (event_id) WHERE is_void IS NOT TRUE
