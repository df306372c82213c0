WITH given_events AS (SELECT * FROM demand_events)
SELECT * FROM {{ days_of_given_events }}
