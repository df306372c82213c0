WITH conflicts AS (
    SELECT dish_id, dish_name, hotel_code,
        unnest([
            if(veg_or_nonveg = 'Veg' AND NOT veg_flag, 'listed_veg', NULL),
            if(veg_or_nonveg = 'Non-Veg' AND veg_flag, 'listed_non_veg', NULL),
            if(menu_items.category <> dishes_master.category, 'other_category', NULL),
            if(NOT active, 'inactive', NULL)
        ]) AS conflict
    FROM menu_items JOIN dishes_master USING (dish_id)
    WHERE is_available
)
SELECT dish_id, conflict, dish_name, count(*) AS item_rows,
    count(DISTINCT hotel_code) AS hotel_count
FROM conflicts
WHERE conflict IS NOT NULL
GROUP BY ALL
