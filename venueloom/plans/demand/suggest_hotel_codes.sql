WITH unknown AS (
    SELECT trim(hotel_code, ' ') AS unknown_code, count(*) AS staged_rows
    FROM demand_events_source
    WHERE trim(hotel_code, ' ') <> '' AND trim(hotel_code, ' ') NOT IN (SELECT code FROM hotels)
    GROUP BY ALL
), distances AS (
    SELECT unknown_code, code,
        levenshtein(
            regexp_replace(upper(unknown_code), '[^A-Z0-9]', '', 'g'),
            regexp_replace(upper(code), '[^A-Z0-9]', '', 'g')
        ) AS distance
    FROM unknown, hotels
), nearest AS (
    SELECT * FROM distances
    WHERE distance <= 1
    QUALIFY distance = min(distance) OVER (PARTITION BY unknown_code)
)
SELECT unknown_code, staged_rows, min(code) AS suggested_code, min(distance)::INT AS distance,
    count(code) AS candidates
FROM unknown LEFT JOIN nearest USING (unknown_code)
GROUP BY unknown_code, staged_rows
