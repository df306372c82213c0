SELECT * EXCLUDE (is_available)
FROM menu_items
WHERE outlet = 'Lotus' AND meal_period = 'Evening' AND category = 'Appetizers'
