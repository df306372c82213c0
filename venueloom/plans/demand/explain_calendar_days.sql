WITH sources AS (
    SELECT DISTINCT hotel_id, event_date, unnest(source_codes) AS event_code,
        demand_tier AS day_tier
    FROM demand_calendar_by_hotel
)
SELECT hotel_id, event_date, event_code,
    CASE
        WHEN id IS NULL THEN 'unknown'
        WHEN event_date BETWEEN start_date AND end_date THEN 'current'
        ELSE 'stale'
    END AS source_status,
    id AS event_id, event_name, demand_tier AS event_tier, day_tier,
    source_status = 'current' AND demand_tier = day_tier AS explains_tier
FROM sources LEFT JOIN demand_events USING (hotel_id, event_code)
WHERE event_code IS NOT NULL
