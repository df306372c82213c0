WITH old_days AS {{ rebuild_demand_calendar }},
given_events AS {{ merged_events_without_ids }},
new_days AS {{ days_of_given_events }}
SELECT *, 'insert' AS change_type FROM new_days ANTI JOIN old_days USING (hotel_id, event_date)
UNION ALL BY NAME
SELECT *, 'update' AS change_type
FROM (SELECT * FROM new_days EXCEPT SELECT * FROM old_days)
SEMI JOIN old_days USING (hotel_id, event_date)
UNION ALL BY NAME
SELECT hotel_id, event_date, 'delete' AS change_type
FROM old_days ANTI JOIN new_days USING (hotel_id, event_date)
