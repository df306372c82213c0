WITH scoped AS (
    SELECT *, fnb_base::DECIMAL(28, 4) + hall_base AS list_value,
        unnest(['hotel', 'city', 'chain']) AS scope
    FROM {{ price_quotes }} JOIN {{ distinct_enquiries }} USING (enquiry_id)
    WHERE fnb_base IS NOT NULL AND hall_base IS NOT NULL
)
SELECT scope,
    if(scope = 'chain', NULL, city) AS city,
    if(scope = 'hotel', hotel_code, NULL) AS hotel_code,
    make_date(year(event_date), month(event_date), 1) AS month,
    count(*) FILTER (NOT scoped.blocked) AS quoted,
    sum(ifnull(total_price, 0))::DECIMAL(28, 4) AS quoted_value,
    sum(if(scoped.blocked, 0, ifnull(total_price, 0) - list_value))::DECIMAL(28, 4)
        AS pricing_effect,
    count(*) FILTER (scoped.blocked) AS blocked,
    sum(if(scoped.blocked, list_value, 0))::DECIMAL(28, 4) AS blocked_value
FROM scoped
GROUP BY 1, 2, 3, 4
