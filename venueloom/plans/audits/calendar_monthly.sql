SELECT hotel_id, hotel_code, hotel_name, city,
    make_date(year(event_date), month(event_date), 1) AS month,
    count(*) FILTER (demand_tier = 'HIGH') AS days_high,
    count(*) FILTER (demand_tier = 'NORMAL') AS days_normal,
    count(*) FILTER (demand_tier = 'LOW') AS days_low,
    count(*) FILTER (is_blackout) AS days_blackout,
    count(*) AS days_total
FROM {{ coming_days }}
GROUP BY ALL
