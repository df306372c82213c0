WITH derived AS {{ rebuild_demand_calendar }}
SELECT *, 'replaced' AS merge_action
FROM derived SEMI JOIN demand_calendar_by_hotel USING (hotel_id, event_date)
UNION ALL
SELECT *, 'inserted' FROM derived ANTI JOIN demand_calendar_by_hotel USING (hotel_id, event_date)
UNION ALL
SELECT *, 'kept' FROM demand_calendar_by_hotel ANTI JOIN derived USING (hotel_id, event_date)
