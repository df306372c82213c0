WITH given_events AS {{ stream_upsert_events }}
SELECT * FROM {{ days_of_given_events }}
