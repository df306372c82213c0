SELECT * REPLACE (
    nullif(trim(event_name, ' '), '') AS event_name,
    coalesce(upper(trim(timing, ' ')), '') AS timing,
    nullif(upper(trim(fnb_adjust_type, ' ')), '') AS fnb_adjust_type,
    nullif(upper(trim(hall_adjust_type, ' ')), '') AS hall_adjust_type,
    nullif(trim(notes, ' '), '') AS notes
)
FROM demand_events_source
