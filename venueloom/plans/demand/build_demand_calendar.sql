WITH given_events AS {{ merged_events_without_ids }},
derived AS {{ days_of_given_events }}
SELECT *, true AS from_events FROM derived
UNION ALL
SELECT *, false FROM demand_calendar_by_hotel ANTI JOIN derived USING (hotel_id, event_date)
