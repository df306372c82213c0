WITH checked AS (
    SELECT row_id, hotel_id, load_id, event_code,
        CASE
            WHEN hotel_id IS NULL THEN 'no_hotel'
            WHEN event_name IS NULL THEN 'missing_name'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
            WHEN priority_overflow THEN 'priority_overflow'
        END AS fault
    FROM {{ resolve_staged_hotels }}
    JOIN {{ clean_staged_events }} USING (row_id)
    JOIN (SELECT row_id, load_id FROM demand_events_source) USING (row_id)
)
SELECT * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN count(*) OVER (PARTITION BY load_id, hotel_id, event_code, fault) > 1
            THEN 'repeated_key'
        ELSE 'accepted'
    END AS verdict
FROM checked
