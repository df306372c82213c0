SELECT enquiry_id, hotel_id, event_date, row_id, loaded_at
FROM demand_events_source
JOIN {{ resolve_staged_hotels }} USING (row_id)
JOIN {{ distinct_enquiries }} USING (hotel_id)
WHERE is_blackout AND event_date BETWEEN start_date AND end_date
    AND loaded_at > enquired_at AND timezone('UTC', loaded_at)::DATE <= event_date
QUALIFY row_number() OVER (PARTITION BY enquiry_id ORDER BY loaded_at, row_id) = 1
