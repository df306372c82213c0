WITH compared AS (
    SELECT hotel_id, event_date, s.demand_tier AS stored_tier, d.demand_tier AS derived_tier,
        list_filter([
            if(
                s.allow_bot_discount IS DISTINCT FROM d.allow_bot_discount, 'allow_bot_discount', ''
            ),
            if(s.demand_tier IS DISTINCT FROM d.demand_tier, 'demand_tier', ''),
            if(s.fnb_adjust_type IS DISTINCT FROM d.fnb_adjust_type, 'fnb_adjust_type', ''),
            if(s.fnb_adjust_value IS DISTINCT FROM d.fnb_adjust_value, 'fnb_adjust_value', ''),
            if(s.hall_adjust_type IS DISTINCT FROM d.hall_adjust_type, 'hall_adjust_type', ''),
            if(s.hall_adjust_value IS DISTINCT FROM d.hall_adjust_value, 'hall_adjust_value', ''),
            if(s.is_blackout IS DISTINCT FROM d.is_blackout, 'is_blackout', ''),
            if(s.source_codes IS DISTINCT FROM d.source_codes, 'source_codes', '')
        ], lambda name: name <> '') AS differing
    FROM demand_calendar_by_hotel s
    FULL JOIN {{ rebuild_demand_calendar }} d USING (hotel_id, event_date)
)
SELECT hotel_id, event_date,
    CASE
        WHEN stored_tier IS NULL THEN 'missing'
        WHEN derived_tier IS NULL THEN 'stale'
        ELSE 'changed'
    END AS drift,
    if(drift = 'changed', differing, []) AS changed_columns, stored_tier, derived_tier
FROM compared
WHERE len(differing) > 0
