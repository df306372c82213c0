-- The statement that uses this one defines `given_events`.
SELECT
    hotel_id,
    start_date + day_no::INT AS event_date,
    CASE
        WHEN bool_or(demand_tier = 'HIGH') THEN 'HIGH'
        WHEN bool_or(demand_tier = 'NORMAL') THEN 'NORMAL'
        ELSE 'LOW'
    END AS demand_tier,
    max(is_blackout) AS is_blackout,
    max(fnb_adjust_type) AS fnb_adjust_type,
    max(if(fnb_adjust_type IS NULL, NULL, fnb_adjust_value)) AS fnb_adjust_value,
    max(hall_adjust_type) AS hall_adjust_type,
    max(if(hall_adjust_type IS NULL, NULL, hall_adjust_value)) AS hall_adjust_value,
    max(allow_bot_discount) AS allow_bot_discount,
    list_sort(list(event_code)) AS source_codes
FROM (SELECT *, unnest(range(end_date - start_date + 1)) AS day_no FROM given_events)
WHERE hotel_id IS NOT NULL
GROUP BY ALL
