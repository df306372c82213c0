WITH hotel_links AS (
    SELECT 'demand_events' AS table_name, hotel_id FROM demand_events
    UNION ALL SELECT 'demand_calendar_by_hotel', hotel_id FROM demand_calendar_by_hotel
    UNION ALL SELECT 'halls', hotel_id FROM halls
)
SELECT table_name, 'hotel_id' AS column_name, hotel_id::VARCHAR AS missing_key,
    count(*) AS child_rows
FROM hotel_links
WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT id FROM hotels)
GROUP BY ALL
UNION ALL
SELECT 'menu_items', 'dish_id', dish_id, count(*)
FROM menu_items
WHERE dish_id IS NOT NULL AND dish_id NOT IN (SELECT dish_id FROM dishes_master)
GROUP BY ALL
