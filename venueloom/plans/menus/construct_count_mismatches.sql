SELECT * EXCLUDE (notes), total_required::BIGINT - veg_count - nonveg_count AS difference
FROM package_constructs
WHERE difference <> 0
    AND NOT (category = 'Breads' AND veg_count = 0 AND nonveg_count = 0 AND total_required > 0)
