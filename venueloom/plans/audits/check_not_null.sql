WITH counts AS (
    SELECT 'demand_events' AS table_name, count(*) AS total_rows,
        count(COLUMNS('^(id|hotel_id|event_code|event_name|start_date|end_date|demand_tier)$'))
    FROM demand_events
    UNION ALL BY NAME
    SELECT 'demand_calendar_by_hotel' AS table_name, count(*) AS total_rows,
        count(COLUMNS('^(hotel_id|event_date|demand_tier)$'))
    FROM demand_calendar_by_hotel
    UNION ALL BY NAME
    SELECT 'dishes_master' AS table_name, count(*) AS total_rows,
        count(COLUMNS('^(dish_id|dish_name|category|veg_flag|contains_.*|active)$'))
    FROM dishes_master
    UNION ALL BY NAME
    SELECT 'menu_catalog' AS table_name, count(*) AS total_rows, count(COLUMNS(* EXCLUDE notes))
    FROM menu_catalog
    UNION ALL BY NAME
    SELECT 'package_constructs' AS table_name, count(*) AS total_rows,
        count(COLUMNS(* EXCLUDE notes))
    FROM package_constructs
    UNION ALL BY NAME
    SELECT 'menu_items' AS table_name, count(*) AS total_rows,
        count(COLUMNS(* EXCLUDE veg_or_nonveg))
    FROM menu_items
)
SELECT table_name, column_name, total_rows - filled AS null_rows, total_rows
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled
)
