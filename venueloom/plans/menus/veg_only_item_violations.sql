SELECT city, hotel_code, outlet, meal_period, category, dish_id,
    CASE
        WHEN veg_or_nonveg = 'Non-Veg' THEN 'non_veg'
        WHEN meal_period = 'BreakfastMeeting' AND category = 'Eggs' THEN 'breakfast_eggs'
    END AS reason
FROM menu_items JOIN hotels ON code = hotel_code
WHERE city IN ('Kumbakonam', 'Guruvayur') AND reason IS NOT NULL
