SELECT hotel_id, start_date + unnest(range(end_date - start_date + 1))::INT AS event_date,
    event_code, demand_tier, is_blackout, COLUMNS('_adjust_'), allow_bot_discount
FROM demand_events
WHERE hotel_id IS NOT NULL
