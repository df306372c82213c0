SELECT * FROM demand_events JOIN {{ hotel_details }} USING (hotel_id) WHERE end_date < start_date
