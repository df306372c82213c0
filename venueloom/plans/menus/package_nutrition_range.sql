WITH ranked AS (
    SELECT n.*, calories_kcal, ifnull(calories_kcal, 0) AS kcal,
        [lower(trim(entry, ' ')) FOR entry IN string_split(ifnull(allergens, ''), ',')] AS named,
        row_number() OVER (need ORDER BY ifnull(calories_kcal, 0)) <= needed AS in_lightest,
        row_number() OVER (need ORDER BY ifnull(calories_kcal, 0) DESC) <= needed AS in_richest
    FROM {{ needs_with_pool_dishes }} n LEFT JOIN dishes_master USING (dish_id)
    WINDOW need AS (PARTITION BY hotel_code, city, outlet, meal_period, package, n.category, diet)
)
SELECT hotel_code, city, outlet, meal_period, package,
    count(dish_id) FILTER (in_lightest) AS dishes,
    (sum(kcal) FILTER (in_lightest))::BIGINT AS min_kcal,
    (sum(kcal) FILTER (in_richest))::BIGINT AS max_kcal,
    count(calories_kcal) = count(dish_id) AS kcal_complete,
    list_sort(list_distinct(flatten(list(list_filter(named, lambda name: name <> '')))))
        AS allergens
FROM ranked
GROUP BY hotel_code, city, outlet, meal_period, package
