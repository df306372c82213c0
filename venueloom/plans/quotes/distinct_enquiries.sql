SELECT DISTINCT enquiries.*, id AS hotel_id, city, timezone('UTC', enquired_at)::DATE AS enquired_on
FROM enquiries LEFT JOIN hotels ON code = hotel_code
