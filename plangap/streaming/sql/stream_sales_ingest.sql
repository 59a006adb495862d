SELECT transaction_id, event_id, date_key, region_id, net_revenue
FROM deciding_events WHERE NOT is_void
