SELECT * FROM demand_events_source WHERE end_date < start_date
