SELECT *, greatest(needed - pool_size, 0) AS shortfall
FROM (
    SELECT * EXCLUDE (dish_id), count(dish_id) AS pool_size
    FROM {{ needs_with_pool_dishes }}
    GROUP BY ALL
)
