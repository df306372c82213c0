WITH reasons AS (
    SELECT *,
        CASE
            WHEN is_blackout THEN 'blackout'
            WHEN regexp_matches(lower(priority_raw), 'high|peak|wedding') THEN 'priority_keyword'
            WHEN regexp_matches(lower(timing), 'high|peak|wedding') THEN 'timing_keyword'
            WHEN regexp_matches(lower(event_name), 'high|peak|wedding') THEN 'name_keyword'
            ELSE 'priority_band'
        END AS reason,
        CASE
            WHEN reason <> 'priority_band' OR priority >= 8 THEN 'HIGH'
            WHEN priority >= 5 THEN 'NORMAL'
            ELSE 'LOW'
        END AS new_tier
    FROM demand_events
)
SELECT id, hotel_id, event_code, demand_tier AS old_tier, new_tier, reason
FROM reasons
WHERE new_tier <> demand_tier
