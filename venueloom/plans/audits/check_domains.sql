WITH cells (table_name, column_name, bad_value) AS (
    SELECT 'demand_events', 'demand_tier', demand_tier FROM demand_events
    UNION ALL SELECT 'demand_events', 'fnb_adjust_type', fnb_adjust_type FROM demand_events
    UNION ALL SELECT 'demand_events', 'hall_adjust_type', hall_adjust_type FROM demand_events
    UNION ALL SELECT 'demand_calendar_by_hotel', 'demand_tier', demand_tier
    FROM demand_calendar_by_hotel
    UNION ALL SELECT 'menu_catalog', 'meal_period', meal_period FROM menu_catalog
    UNION ALL SELECT 'package_constructs', 'meal_period', meal_period FROM package_constructs
    UNION ALL SELECT 'package_constructs', 'package', package FROM package_constructs
    UNION ALL SELECT 'menu_items', 'meal_period', meal_period FROM menu_items
    UNION ALL SELECT 'menu_items', 'veg_or_nonveg', veg_or_nonveg FROM menu_items
)
SELECT *, count(*) AS row_count
FROM cells
WHERE NOT CASE column_name
    WHEN 'demand_tier' THEN bad_value IN ('LOW', 'NORMAL', 'HIGH')
    WHEN 'meal_period' THEN bad_value IN ('DayDelegate', 'Evening', 'BreakfastMeeting')
    WHEN 'package' THEN bad_value IN ('Silver', 'Gold', 'Platinum')
    WHEN 'veg_or_nonveg' THEN bad_value IN ('Veg', 'Non-Veg')
    ELSE bad_value IN ('ABS', 'PCT')
END
GROUP BY ALL
