SELECT *
FROM demand_calendar_by_hotel JOIN {{ hotel_details }} USING (hotel_id)
WHERE event_date - DATE '2025-10-01' BETWEEN 0 AND 730
