SELECT *
FROM demand_events JOIN {{ hotel_details }} USING (hotel_id)
WHERE upper(timing) NOT IN ('BREAKFAST', 'DAY', 'EVENING')
