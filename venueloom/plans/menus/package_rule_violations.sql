WITH rules AS (
    SELECT * FROM {{ load_package_rules }} WHERE is_current
), first_rules AS (
    SELECT * FROM rules
    QUALIFY row_number() OVER (PARTITION BY meal_period, package, category ORDER BY rule_no) = 1
), stations AS (
    SELECT city, outlet, meal_period, package,
        ifnull(max(total_required) FILTER (c.category = 'Live Stations'), 0) AS actual,
        max(min_live_stations) AS fewest, min(max_live_stations) AS most
    FROM package_constructs c JOIN rules USING (meal_period, package)
    GROUP BY ALL
)
SELECT city, outlet, meal_period, package, category, 'required' AS violation,
    total_required AS actual, required AS rule_value
FROM package_constructs JOIN first_rules USING (meal_period, package, category)
WHERE total_required <> required
UNION ALL
SELECT city, outlet, meal_period, package, 'Live Stations', 'too_few_stations', actual, fewest
FROM stations WHERE actual < fewest
UNION ALL
SELECT city, outlet, meal_period, package, 'Live Stations', 'too_many_stations', actual, most
FROM stations WHERE actual > most
