WITH dated AS (
    SELECT * FROM demand_events WHERE start_date <= end_date AND hotel_id IN (SELECT id FROM hotels)
), openings AS (
    SELECT DISTINCT hotel_id, start_date AS cluster_start
    FROM dated e
    WHERE NOT EXISTS (
        SELECT 1 FROM dated earlier
        WHERE earlier.hotel_id = e.hotel_id
            AND earlier.start_date < e.start_date AND earlier.end_date >= e.start_date
    )
)
SELECT id, dated.hotel_id, min(id) OVER members AS cluster_id,
    count(*) OVER members AS cluster_size,
    cluster_start, max(end_date) OVER members AS cluster_end
FROM dated ASOF JOIN openings ON dated.hotel_id = openings.hotel_id AND start_date >= cluster_start
WINDOW members AS (PARTITION BY dated.hotel_id, cluster_start)
