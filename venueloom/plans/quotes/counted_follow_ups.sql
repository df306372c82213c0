SELECT enquiry_id, action, acted_at
FROM (SELECT enquiry_id, enquired_at, unnest(follow_ups, recursive := true) FROM enquiries)
WHERE acted_at BETWEEN enquired_at AND TIMESTAMPTZ '2025-10-01 00:00:00+00'
