SELECT 'A1_events_bad_ranges' AS section, count(*) AS result_rows, count(*) AS findings,
    true AS critical
FROM {{ events_bad_ranges }}
UNION ALL
SELECT 'A2_events_missing_hotel', count(*), count(*), true FROM {{ events_missing_hotel }}
UNION ALL
SELECT 'A3_events_priority_out_of_bounds', count(*), count(*), false
FROM {{ events_priority_out_of_bounds }}
UNION ALL
SELECT 'A4_events_timing_invalid', count(*), count(*), false FROM {{ events_timing_invalid }}
UNION ALL
SELECT 'A5_events_exact_duplicates', count(*), count(*), false FROM {{ events_exact_duplicates }}
UNION ALL
SELECT 'A6_events_overlaps', count(*), count(*), true FROM {{ events_overlaps }}
UNION ALL
SELECT 'B1_calendar_monthly', count(*), 0, false FROM {{ calendar_monthly }}
UNION ALL
SELECT 'B2_calendar_flagged_without_source', count(*), count(*), true
FROM {{ calendar_flagged_without_source }}
UNION ALL
SELECT 'B3_calendar_adjust_summary', count(*), 0, false FROM {{ calendar_adjust_summary }}
UNION ALL
SELECT 'B4_calendar_blackout_allows_discount', count(*), count(*), true
FROM {{ calendar_blackout_allows_discount }}
UNION ALL
SELECT 'B5_calendar_completeness', count(*), count(*) FILTER (missing_days > 0), true
FROM {{ calendar_completeness }}
