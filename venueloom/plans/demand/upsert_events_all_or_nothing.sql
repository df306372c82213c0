WITH screened AS {{ screened_rows }},
loads AS (
    SELECT load_id, min(loaded_at) AS started_at,
        count(DISTINCT row_id) AS staged_rows,
        count(*) FILTER (verdict = 'no_hotel') AS dropped_rows,
        count(DISTINCT row_id) FILTER (verdict NOT IN ('accepted', 'no_hotel')) AS offending_rows
    FROM screened
    GROUP BY load_id
), writes AS (
    SELECT load_id,
        id IS NULL
            AND row_number() OVER (
                PARTITION BY hotel_id, event_code ORDER BY started_at, load_id
            ) = 1
            AS is_insert
    FROM screened
    JOIN loads USING (load_id)
    LEFT JOIN demand_events USING (hotel_id, event_code)
    WHERE verdict = 'accepted' AND offending_rows = 0
)
SELECT load_id, if(offending_rows > 0, 'refused', 'applied') AS status,
    staged_rows, dropped_rows, offending_rows,
    count(*) FILTER (is_insert) AS inserted, count(*) FILTER (NOT is_insert) AS updated
FROM loads LEFT JOIN writes USING (load_id)
GROUP BY ALL
