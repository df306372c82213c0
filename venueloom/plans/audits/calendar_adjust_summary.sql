SELECT hotel_id, hotel_code, hotel_name, city,
    count(*) FILTER (has_adjust) AS adjusted_days, count(*) AS total_days
FROM {{ calendar_price_adjustments }}
GROUP BY ALL
