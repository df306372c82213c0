WITH wanted AS (
    SELECT *,
        unnest(['D_2_TRANSFER', 'D_3_29', 'D_30_89', 'D_90_119', 'D_120_PLUS']) AS window_code
    FROM (SELECT code AS hotel_code, unnest(['LOW', 'NORMAL', 'HIGH']) AS demand_tier FROM hotels)
), lost AS (
    SELECT enquiry_id, hotel_code, demand_tier, window_code
    FROM {{ attach_sla_policy }} JOIN {{ distinct_enquiries }} USING (enquiry_id)
    WHERE enquiry_id IN (SELECT enquiry_id FROM {{ quote_enquiries }} WHERE status = 'no_policy')
)
SELECT hotel_code, demand_tier, window_code,
    if(sla_policies.hotel_code IS NULL, 'not_listed', 'no_hold_hours') AS gap,
    count(enquiry_id) AS lost_quotes
FROM wanted
LEFT JOIN sla_policies USING (hotel_code, demand_tier, window_code)
LEFT JOIN lost USING (hotel_code, demand_tier, window_code)
WHERE hold_hours IS NULL
GROUP BY ALL
