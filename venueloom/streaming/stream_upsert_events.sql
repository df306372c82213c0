WITH winners AS (
    SELECT * EXCLUDE (row_id, load_id, verdict, loaded_at),
        loaded_at AS updated_at, row_id AS source_row_id
    FROM {{ screened_rows }}
    WHERE verdict IN ('accepted', 'repeated_key')
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, event_code ORDER BY loaded_at DESC, row_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * EXCLUDE (id, created_at) FROM demand_events ANTI JOIN winners USING (hotel_id, event_code)
