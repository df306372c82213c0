WITH closed_days AS (
    SELECT DISTINCT hotel_id, event_date
    FROM {{ expand_event_days }}
    WHERE is_blackout AND event_date BETWEEN DATE '2025-10-01' AND DATE '2027-10-01'
)
SELECT id, hotel_id, event_code, is_blackout IS TRUE AS own_blackout,
    count(*) AS blackout_days, min(event_date) AS first_blackout_date
FROM demand_events JOIN closed_days USING (hotel_id)
WHERE allow_bot_discount AND event_date BETWEEN start_date AND end_date
GROUP BY ALL
