-- One row per need and dish of its pool; a need with an empty pool has one row without a dish.
WITH asks AS (
    SELECT *, 'Veg' AS diet, veg_count AS needed FROM package_constructs
    UNION ALL
    SELECT *, 'Non-Veg', nonveg_count FROM package_constructs
    UNION ALL
    SELECT *, 'Any', total_required FROM package_constructs WHERE veg_count = 0 AND nonveg_count = 0
), needs AS (
    SELECT DISTINCT hotel_code, city, outlet, meal_period, package, category, diet, needed
    FROM menu_catalog JOIN asks USING (city, outlet, meal_period, category)
    WHERE hotel_code IS NOT NULL AND needed > 0
), pools AS (
    SELECT DISTINCT hotel_code, outlet, meal_period, category, dish_id,
        unnest([veg_or_nonveg, 'Any']) AS diet
    FROM menu_items
    WHERE is_available AND dish_id IN (SELECT dish_id FROM dishes_master WHERE active)
)
SELECT * FROM needs LEFT JOIN pools USING (hotel_code, outlet, meal_period, category, diet)
