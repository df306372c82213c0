WITH counts (check_no, check_name, result_rows) AS (
    SELECT 1, 'veg_only_violations', count(*) FROM {{ veg_only_violations }}
    UNION ALL
    SELECT 2, 'breakfast_egg_violations', count(*) FROM {{ breakfast_egg_violations }}
    UNION ALL
    SELECT 3, 'constructs_missing_from_catalog', count(*)
    FROM {{ constructs_missing_from_catalog }}
    WHERE match_rule = 'code_contains_city'
    UNION ALL
    SELECT 4, 'orphan_menu_items', count(*) FROM {{ orphan_menu_items }}
    UNION ALL
    SELECT 5, 'package_category_coverage', count(*) FROM {{ package_category_coverage }}
    UNION ALL
    SELECT 6, 'dish_pool', count(*) FROM {{ dish_pool }}
)
SELECT *, if(check_no <= 4, result_rows = 0, NULL) AS passed FROM counts
