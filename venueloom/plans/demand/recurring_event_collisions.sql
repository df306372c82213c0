WITH occurrences AS (
    SELECT hotel_id, event_code, start_date, row_id
    FROM {{ screened_rows }}
    WHERE verdict IN ('accepted', 'repeated_key')
    UNION ALL BY NAME
    SELECT hotel_id, event_code, start_date, id FROM demand_events WHERE hotel_id IS NOT NULL
)
SELECT hotel_id, event_code, min(start_date) AS first_start, max(start_date) AS last_start,
    count(row_id) AS staged_rows, max(id) AS stored_id
FROM occurrences
GROUP BY ALL
HAVING last_start - first_start >= 180
