WITH marked AS (
    SELECT *,
        (start_date, end_date, demand_tier, is_blackout)
            IS DISTINCT FROM lag((start_date, end_date, demand_tier, is_blackout)) OVER in_order
            AS is_change
    FROM {{ screened_rows }}
    WHERE verdict = 'accepted'
    WINDOW in_order AS (PARTITION BY hotel_id, event_code ORDER BY loaded_at, row_id)
), numbered AS (
    SELECT *,
        (
            sum(is_change::INT) OVER (PARTITION BY hotel_id, event_code ORDER BY loaded_at, row_id)
        )::INT
            AS version_no
    FROM marked
), versions AS (
    SELECT hotel_id, event_code, version_no, start_date, end_date, demand_tier, is_blackout,
        count(*) AS row_count, min(loaded_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY hotel_id, event_code ORDER BY version_no) AS valid_to
FROM versions
