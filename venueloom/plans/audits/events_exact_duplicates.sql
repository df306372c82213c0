SELECT * EXCLUDE (ids), len(ids) AS dup_count, list_min(ids) AS sample_id
FROM (
    SELECT hotel_id, event_name, start_date, end_date, upper(ifnull(timing, '')) AS timing_key,
        list(id) AS ids
    FROM demand_events
    GROUP BY ALL
)
WHERE len(ids) > 1
