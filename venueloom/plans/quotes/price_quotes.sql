WITH terms AS (
    SELECT enquiry_id, is_blackout IS TRUE AS blocked,
        fnb_base::DECIMAL(38, 4) AS fnb, hall_base::DECIMAL(38, 4) AS hall,
        CASE fnb_adjust_type
            WHEN 'ABS' THEN fnb_adjust_value WHEN 'PCT' THEN fnb * fnb_adjust_value * 0.01
        END AS fnb_extra,
        CASE hall_adjust_type
            WHEN 'ABS' THEN hall_adjust_value WHEN 'PCT' THEN hall * hall_adjust_value * 0.01
        END AS hall_extra,
        if(allow_bot_discount, discount_pct, NULL) AS discount
    FROM {{ distinct_enquiries }} LEFT JOIN demand_calendar_by_hotel USING (hotel_id, event_date)
    WHERE hotel_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT enquiry_id, blocked,
    try_cast(if(blocked, NULL, round(fnb + ifnull(fnb_extra, 0), 2)) AS DECIMAL(18, 2))
        AS fnb_price,
    try_cast(if(blocked, NULL, round(hall + ifnull(hall_extra, 0), 2)) AS DECIMAL(18, 2))
        AS hall_price,
    if(blocked, NULL, ifnull(discount, 0))::DECIMAL(18, 4) AS discount_applied,
    try_cast(
        round((fnb_price::DECIMAL(38, 2) + hall_price) * (100 - discount_applied) * 0.01, 2)
        AS DECIMAL(18, 2)
    ) AS total_price,
    NOT blocked AND (
        fnb IS NOT NULL AND fnb_price IS NULL
        OR hall IS NOT NULL AND hall_price IS NULL
        OR fnb IS NOT NULL AND hall IS NOT NULL AND total_price IS NULL
    ) AS price_overflow
FROM terms
