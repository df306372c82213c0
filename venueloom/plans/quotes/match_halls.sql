SELECT enquiry_id, hall_id, outlet, capacity, capacity - pax AS spare_seats,
    (row_number() OVER (PARTITION BY enquiry_id ORDER BY capacity, hall_id))::INT AS fit_rank
FROM {{ distinct_enquiries }} JOIN halls USING (hotel_id)
WHERE pax BETWEEN 1 AND capacity AND list_contains(seating_styles, seating_style)
