WITH states AS (
    SELECT hotel_id, event_date,
        CASE WHEN is_filler THEN 'MISSING' WHEN is_blackout THEN 'BLACKOUT' ELSE demand_tier END
            AS day_state
    FROM {{ dense_calendar }}
), runs AS (
    SELECT *,
        event_date - (row_number() OVER (PARTITION BY hotel_id, day_state ORDER BY event_date))::INT
            AS run
    FROM states
)
SELECT hotel_id, min(event_date) AS first_date, max(event_date) AS last_date, day_state,
    count(*)::INT AS day_count
FROM runs
GROUP BY hotel_id, day_state, run
