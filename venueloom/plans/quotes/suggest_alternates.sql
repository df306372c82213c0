WITH blackouts AS (
    SELECT hotel_id, event_date FROM demand_calendar_by_hotel WHERE is_blackout
), stuck AS (
    SELECT *, unnest(range(-3, 4))::INT AS shift
    FROM {{ distinct_enquiries }} e
    WHERE hotel_id IS NOT NULL AND (
        enquiry_id NOT IN (SELECT enquiry_id FROM {{ match_halls }})
        OR EXISTS (
            SELECT 1 FROM blackouts b WHERE b.hotel_id = e.hotel_id AND b.event_date = e.event_date
        )
    )
), candidates AS (
    SELECT DISTINCT enquiry_id, other.id, other.code AS alt_hotel_code,
        event_date + shift AS alt_date, abs(shift) AS days_away
    FROM stuck
    JOIN hotels other ON other.id = stuck.hotel_id OR other.city = stuck.city
    JOIN halls ON halls.hotel_id = other.id
    WHERE pax BETWEEN 1 AND capacity AND list_contains(seating_styles, seating_style)
        AND event_date + shift >= enquired_on
)
SELECT enquiry_id,
    (row_number() OVER (PARTITION BY enquiry_id ORDER BY days_away, alt_date, alt_hotel_code))::INT
        AS alt_rank,
    alt_hotel_code, alt_date, days_away
FROM candidates ANTI JOIN blackouts ON hotel_id = id AND event_date = alt_date
QUALIFY alt_rank <= 3
