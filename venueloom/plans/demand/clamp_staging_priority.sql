SELECT row_id, coalesce(bound, priority) AS priority, bound IS NOT NULL AS clamped
FROM (
    SELECT *,
        CASE
            WHEN regexp_full_match(priority, ' *-0*[1-9][0-9]* *') THEN '0'
            WHEN regexp_full_match(priority, ' *\+?0*(1[1-9]|[2-9][0-9]|[1-9][0-9]{2,}) *')
                THEN '10'
        END AS bound
    FROM demand_events_source
)
