SELECT *
FROM demand_events JOIN {{ hotel_details }} USING (hotel_id)
WHERE priority NOT BETWEEN 0 AND 10
