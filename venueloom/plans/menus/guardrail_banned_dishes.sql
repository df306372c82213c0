WITH offered AS (
    SELECT DISTINCT hotel_code, outlet, meal_period, i.category, dish_id, calories_kcal,
        [lower(trim(entry, ' ')) FOR entry IN string_split(allergens, ',')] AS allergens
    FROM menu_items i JOIN dishes_master USING (dish_id)
    WHERE is_available AND hotel_code || outlet || meal_period || i.category IS NOT NULL
), judged AS (
    SELECT o.hotel_code, outlet, o.meal_period, category, dish_id,
        flatten(list([
            lower(trim(ban, ' ')) FOR ban IN g.banned_allergens
            IF trim(ban, ' ') <> '' AND list_contains(allergens, lower(trim(ban, ' ')))
        ])) AS found,
        min(max_dish_kcal) FILTER (calories_kcal > max_dish_kcal) AS kcal_limit
    FROM offered o JOIN menu_guardrails g
        ON ifnull(g.hotel_code = o.hotel_code, true) AND ifnull(g.meal_period = o.meal_period, true)
    GROUP BY ALL
)
SELECT * EXCLUDE (found, kcal_limit), list_sort(list_distinct(found)) AS banned_allergens,
    kcal_limit
FROM judged
WHERE len(found) > 0 OR kcal_limit IS NOT NULL
