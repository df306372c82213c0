SELECT * FROM demand_events WHERE hotel_id IS NULL
