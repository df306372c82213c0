SELECT *
FROM {{ screen_staged_events }}
JOIN (SELECT * EXCLUDE (event_code, priority_overflow) FROM {{ clean_staged_events }})
    USING (row_id)
JOIN (SELECT row_id, loaded_at FROM demand_events_source) USING (row_id)
