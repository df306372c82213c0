SELECT enquiry_id, hotel_id, event_date,
    if(has_day, ifnull(demand_tier, 'LOW'), NULL) AS demand_tier,
    if(has_day, is_blackout IS TRUE, NULL) AS is_blackout,
    if(has_day, allow_bot_discount IS TRUE, NULL) AS allow_bot_discount,
    days.demand_tier IS NOT NULL AS in_calendar
FROM (
    SELECT *, hotel_id IS NOT NULL AND event_date IS NOT NULL AS has_day
    FROM {{ distinct_enquiries }}
)
LEFT JOIN demand_calendar_by_hotel days USING (hotel_id, event_date)
