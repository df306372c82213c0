WITH named AS (
    SELECT *, regexp_replace(lower(event_name), '[^a-z0-9]', '', 'g') AS plain FROM demand_events
)
SELECT hotel_id, a.id AS event_id_a, b.id AS event_id_b,
    levenshtein(a.plain, b.plain)::INT AS name_distance,
    abs(a.start_date - b.start_date)::INT AS days_apart
FROM named a JOIN named b USING (hotel_id)
WHERE a.id < b.id AND a.plain <> '' AND b.plain <> '' AND days_apart <= 3 AND name_distance <= 2
    AND (a.event_name, a.start_date, a.end_date) <> (b.event_name, b.start_date, b.end_date)
