WITH present AS (SELECT hotel_id, count(*) AS days FROM {{ coming_days }} GROUP BY ALL)
SELECT hotel_code, hotel_name, city, ifnull(days, 0) AS days_present, 731 AS expected_days,
    expected_days - days_present AS missing_days
FROM {{ hotel_details }} LEFT JOIN present USING (hotel_id)
