WITH documents AS (
    SELECT file_id, uploaded_at, if(json_valid(body), body, '{}')::JSON AS document
    FROM uploaded_files
    WHERE kind = 'package_rules'
), entries AS (
    SELECT file_id, unnest(rules) AS rule, generate_subscripts(rules, 1)::INT AS rule_no
    FROM (SELECT file_id, json_extract(document, '$.rules[*]') AS rules FROM documents)
), fields AS (
    SELECT file_id, rule,
        unnest([
            'meal_period', 'package', 'category',
            'required', 'priority', 'min_live_stations', 'max_live_stations'
        ]) AS field
    FROM entries
), mistyped AS (
    SELECT file_id
    FROM fields
    WHERE json_type(rule) <> 'OBJECT' OR NOT CASE
        WHEN ifnull(json_type(rule, field), 'NULL') = 'NULL' THEN true
        WHEN field IN ('meal_period', 'package', 'category') THEN json_type(rule, field) = 'VARCHAR'
        ELSE json_type(rule, field) LIKE '%BIGINT' AND try_cast(rule ->> field AS INT) IS NOT NULL
    END
), valid AS (
    SELECT file_id, document ->> 'version' AS version,
        row_number() OVER (ORDER BY uploaded_at DESC, file_id DESC) = 1 AS is_current
    FROM documents ANTI JOIN mistyped USING (file_id)
    WHERE json_type(document, '$.version') = 'VARCHAR' AND json_type(document, '$.rules') = 'ARRAY'
)
SELECT file_id, rule_no, version, is_current,
    rule ->> 'meal_period' AS meal_period,
    rule ->> 'package' AS package,
    rule ->> 'category' AS category,
    try_cast(rule ->> 'required' AS INT) AS required,
    try_cast(rule ->> 'priority' AS INT) AS priority,
    try_cast(rule ->> 'min_live_stations' AS INT) AS min_live_stations,
    try_cast(rule ->> 'max_live_stations' AS INT) AS max_live_stations
FROM valid JOIN entries USING (file_id)
