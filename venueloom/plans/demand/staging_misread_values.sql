WITH cells AS (
    SELECT row_id, 'priority' AS column_name, priority AS typed_value,
        CASE
            WHEN len(regexp_extract_all(priority, '[0-9]+')) > 1 THEN 'digits_joined'
            WHEN regexp_full_match(priority, ' *-[0-9]*[1-9][0-9]* *') THEN 'sign_lost'
            WHEN trim(priority, ' ') <> ''
                AND NOT regexp_matches(lower(priority), '[0-9]|high|peak|wedding')
                THEN 'read_as_lowest'
        END AS problem
    FROM demand_events_source
    UNION ALL
    SELECT row_id, 'fnb_adjust_type', typed.fnb_adjust_type, 'adjustment_ignored'
    FROM demand_events_source typed JOIN {{ clean_staged_events }} taken USING (row_id)
    WHERE taken.fnb_adjust_type IS NULL AND taken.fnb_adjust_value <> 0
    UNION ALL
    SELECT row_id, 'hall_adjust_type', typed.hall_adjust_type, 'adjustment_ignored'
    FROM demand_events_source typed JOIN {{ clean_staged_events }} taken USING (row_id)
    WHERE taken.hall_adjust_type IS NULL AND taken.hall_adjust_value <> 0
)
SELECT nullif(trim(hotel_code, ' '), '') AS hotel_code, column_name, typed_value, problem,
    count(*) AS staged_rows
FROM cells JOIN demand_events_source USING (row_id)
WHERE problem IS NOT NULL
GROUP BY ALL
