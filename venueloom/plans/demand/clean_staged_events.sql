WITH spellings AS (
    SELECT 'PCT' AS canonical, unnest(['PCT', 'PERCENT', 'PERCENTAGE', '%']) AS spelling
    UNION ALL
    SELECT 'ABS', unnest(['ABS', 'FLAT', 'FIXED', 'AMOUNT'])
), staged AS (
    SELECT *,
        array_to_string(regexp_extract_all(priority, '[0-9]'), '') AS digits,
        try_cast(digits AS INT) AS number,
        coalesce(digits <> '' AND number IS NULL, false) AS priority_overflow,
        nullif(trim(event_name, ' '), '') AS name
    FROM demand_events_source
)
SELECT
    row_id,
    coalesce(
        nullif(trim(event_code, ' '), ''),
        array_to_string(regexp_split_to_array(lower(name), '[^a-z0-9]+'), '-')
    ) AS event_code,
    name AS event_name,
    start_date,
    end_date,
    nullif(upper(trim(timing, ' ')), '') AS timing,
    number AS priority,
    nullif(trim(staged.priority, ' '), '') AS priority_raw,
    fnb.canonical AS fnb_adjust_type,
    fnb_adjust_value,
    hall.canonical AS hall_adjust_type,
    hall_adjust_value,
    allow_bot_discount IS TRUE AS allow_bot_discount,
    is_blackout IS TRUE AS is_blackout,
    CASE
        WHEN is_blackout OR priority_overflow OR number >= 8
            OR regexp_matches(lower(staged.priority), 'high|peak|wedding') THEN 'HIGH'
        WHEN number >= 5 THEN 'NORMAL'
        ELSE 'LOW'
    END AS demand_tier,
    nullif(trim(notes, ' '), '') AS notes,
    priority_overflow
FROM staged
LEFT JOIN spellings fnb ON fnb.spelling = upper(trim(fnb_adjust_type, ' '))
LEFT JOIN spellings hall ON hall.spelling = upper(trim(hall_adjust_type, ' '))
