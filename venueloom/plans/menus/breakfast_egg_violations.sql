SELECT city, outlet, package, category
FROM package_constructs
WHERE (meal_period, category) = ('BreakfastMeeting', 'Eggs') AND city NOT IN ('Bengaluru')
