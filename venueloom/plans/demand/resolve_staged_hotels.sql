WITH staged AS (
    SELECT row_id, nullif(trim(hotel_code, ' '), '') AS code,
        nullif(trim(hotel_name, ' '), '') AS name
    FROM demand_events_source
)
SELECT row_id, id AS hotel_id, if(id IS NULL, 'unknown_code', 'code') AS resolution
FROM staged LEFT JOIN hotels USING (code)
WHERE staged.code IS NOT NULL
UNION ALL
SELECT row_id, id,
    CASE
        WHEN staged.name IS NULL THEN 'not_given'
        WHEN id IS NULL THEN 'unknown_name'
        ELSE 'name'
    END
FROM staged LEFT JOIN hotels USING (name)
WHERE staged.code IS NULL
