SELECT *
FROM (
    SELECT city, outlet, meal_period, package, category,
        unnest(['code_contains_city', 'same_city']) AS match_rule
    FROM package_constructs
) wanted
ANTI JOIN menu_catalog offered
    ON offered.outlet = wanted.outlet
    AND offered.meal_period = wanted.meal_period
    AND offered.category = wanted.category
    AND if(match_rule = 'same_city', offered.city = wanted.city, contains(hotel_code, wanted.city))
