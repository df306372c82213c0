WITH windowed AS (
    SELECT enquiry_id, hotel_code, enquired_at, demand_tier, is_blackout,
        (e.event_date - enquired_on)::INT AS days_to_event,
        CASE
            WHEN days_to_event BETWEEN 0 AND 2 THEN 'D_2_TRANSFER'
            WHEN days_to_event BETWEEN 3 AND 29 THEN 'D_3_29'
            WHEN days_to_event BETWEEN 30 AND 89 THEN 'D_30_89'
            WHEN days_to_event BETWEEN 90 AND 119 THEN 'D_90_119'
            WHEN days_to_event >= 120 THEN 'D_120_PLUS'
        END AS window_code
    FROM {{ distinct_enquiries }} e JOIN {{ lookup_demand_tier }} USING (enquiry_id)
)
SELECT enquiry_id, days_to_event, window_code, demand_tier, hold_hours, extension_hours,
    approval_hours,
    if(is_blackout, NULL, enquired_at + to_hours(hold_hours)) AS hold_expires_at
FROM windowed LEFT JOIN sla_policies USING (hotel_code, demand_tier, window_code)
