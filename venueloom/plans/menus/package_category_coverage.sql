SELECT meal_period, package, count(category) AS categories FROM package_constructs GROUP BY ALL
