WITH dates AS (
    SELECT id AS hotel_id, DATE '2025-10-01' + unnest(range(731))::INT AS event_date FROM hotels
)
SELECT *, false AS is_filler
FROM demand_calendar_by_hotel SEMI JOIN dates USING (hotel_id, event_date)
UNION ALL BY NAME
SELECT *, 'LOW' AS demand_tier, false AS is_blackout, false AS allow_bot_discount,
    []::VARCHAR[] AS source_codes, true AS is_filler
FROM dates ANTI JOIN demand_calendar_by_hotel USING (hotel_id, event_date)
