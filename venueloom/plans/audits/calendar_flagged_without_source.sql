SELECT *
FROM {{ coming_days }}
WHERE ifnull(len(source_codes), 0) = 0 AND (is_blackout OR demand_tier <> 'LOW')
