WITH days AS {{ expand_event_days }},
parts AS (
    SELECT *, 'fnb' AS price_part, fnb_adjust_type AS kind, fnb_adjust_value AS amount FROM days
    UNION ALL
    SELECT *, 'hall', hall_adjust_type, hall_adjust_value FROM days
)
SELECT hotel_id, event_date, price_part,
    max(kind) OVER one_price AS merged_type, max(amount) OVER one_price AS merged_value,
    event_code AS lead_code, kind AS lead_type, amount AS lead_value
FROM parts
WHERE kind IS NOT NULL
WINDOW one_price AS (PARTITION BY hotel_id, event_date, price_part)
QUALIFY count(DISTINCT kind) OVER one_price > 1
    AND row_number() OVER (
        one_price
        ORDER BY demand_tier = 'HIGH' DESC, demand_tier = 'NORMAL' DESC, amount DESC NULLS LAST,
            event_code DESC
    ) = 1
