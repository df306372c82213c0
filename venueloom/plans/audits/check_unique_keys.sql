WITH keyed (table_name, key_columns, parts, content) AS (
    SELECT 'demand_events', 'id', [id::VARCHAR], to_json(t) FROM demand_events t
    UNION ALL
    SELECT 'demand_events', 'hotel_id|event_code', [hotel_id::VARCHAR, event_code], to_json(t)
    FROM demand_events t
    UNION ALL
    SELECT 'demand_calendar_by_hotel', 'hotel_id|event_date',
        [hotel_id::VARCHAR, event_date::VARCHAR], to_json(t)
    FROM demand_calendar_by_hotel t
    UNION ALL
    SELECT 'dishes_master', 'dish_id', [dish_id], to_json(t) FROM dishes_master t
    UNION ALL
    SELECT 'menu_catalog', 'hotel_code|outlet|meal_period|category',
        [hotel_code, outlet, meal_period, category], to_json(t)
    FROM menu_catalog t
    UNION ALL
    SELECT 'package_constructs', 'city|outlet|meal_period|package|category',
        [city, outlet, meal_period, package, category], to_json(t)
    FROM package_constructs t
    UNION ALL
    SELECT 'menu_items', 'hotel_code|outlet|meal_period|category|dish_id',
        [hotel_code, outlet, meal_period, category, dish_id], to_json(t)
    FROM menu_items t
)
SELECT table_name, key_columns, array_to_string(parts, '|') AS key_value,
    count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY table_name, key_columns, parts
HAVING count(*) > 1
