SELECT * EXCLUDE (veg_count, total_required, notes)
FROM package_constructs
WHERE city IN ('Kumbakonam', 'Guruvayur') AND nonveg_count > 0
