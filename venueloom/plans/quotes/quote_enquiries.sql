WITH menu_sizes AS (
    SELECT hotel_code, outlet, meal_period, package, sum(least(needed, pool_size))::BIGINT AS dishes
    FROM {{ menu_pool_shortfalls }}
    GROUP BY ALL
), answers AS (
    SELECT enquiry_id,
        CASE
            WHEN hotel_id IS NULL THEN 'unknown_hotel'
            WHEN event_date IS NULL OR event_date < enquired_on THEN 'bad_date'
            WHEN hall_id IS NULL THEN 'no_hall'
            WHEN blocked THEN 'blackout'
            WHEN hold_hours IS NULL THEN 'no_policy'
            ELSE 'quoted'
        END AS status,
        hall_id, demand_tier, window_code, hold_expires_at, total_price,
        ifnull(dishes, 0) AS menu_dishes
    FROM {{ distinct_enquiries }}
    JOIN {{ attach_sla_policy }} USING (enquiry_id)
    LEFT JOIN {{ price_quotes }} USING (enquiry_id)
    LEFT JOIN (SELECT * FROM {{ match_halls }} WHERE fit_rank = 1) USING (enquiry_id)
    LEFT JOIN menu_sizes USING (hotel_code, outlet, meal_period, package)
)
SELECT * FROM answers WHERE status = 'quoted'
UNION ALL BY NAME
SELECT enquiry_id, status FROM answers WHERE status <> 'quoted'
