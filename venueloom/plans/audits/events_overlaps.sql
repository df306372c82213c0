SELECT hotel_id, hotel_code, event_id_a, event_id_b, event_a, event_b, a_start, a_end, b_start,
    b_end
FROM {{ hotel_details }}
JOIN (SELECT hotel_id, id, event_name, start_date, end_date FROM demand_events)
    AS a (hotel_id, event_id_a, event_a, a_start, a_end) USING (hotel_id)
JOIN (SELECT hotel_id, id, event_name, start_date, end_date FROM demand_events)
    AS b (hotel_id, event_id_b, event_b, b_start, b_end) USING (hotel_id)
WHERE event_id_a < event_id_b AND greatest(a_start, b_start) <= least(a_end, b_end)
