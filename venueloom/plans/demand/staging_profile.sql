SELECT hotel_code, count(row_id) AS rows_loaded,
    min(start_date) AS min_start_date, max(end_date) AS max_end_date,
    count(*) FILTER (end_date < start_date) AS bad_ranges
FROM demand_events_source
GROUP BY ALL
