SELECT id AS hotel_id, code AS hotel_code, name AS hotel_name, city FROM hotels
