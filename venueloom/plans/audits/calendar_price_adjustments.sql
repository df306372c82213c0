SELECT *,
    (
        (fnb_adjust_type IN ('ABS', 'PCT') AND fnb_adjust_value <> 0)
        OR (hall_adjust_type IN ('ABS', 'PCT') AND hall_adjust_value <> 0)
    ) IS TRUE AS has_adjust
FROM {{ coming_days }}
