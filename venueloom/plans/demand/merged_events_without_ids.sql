WITH winners AS (
    SELECT *, min(loaded_at) OVER (PARTITION BY hotel_id, event_code) AS first_loaded_at
    FROM {{ screened_rows }}
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, event_code ORDER BY loaded_at DESC, row_id DESC
    ) = 1
)
SELECT winners.* EXCLUDE (row_id, load_id, verdict, loaded_at, first_loaded_at),
    if(id IS NULL, first_loaded_at, created_at) AS created_at,
    loaded_at AS updated_at,
    id AS stored_id,
    if(id IS NULL, 'inserted', 'updated') AS merge_action
FROM winners LEFT JOIN demand_events USING (hotel_id, event_code)
UNION ALL BY NAME
SELECT * EXCLUDE (id), id AS stored_id, 'kept' AS merge_action
FROM demand_events ANTI JOIN winners USING (hotel_id, event_code)
