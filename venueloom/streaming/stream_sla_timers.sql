WITH holds AS (
    SELECT *, enquired_at + to_hours(approval_hours) AS approval_due
    FROM {{ hold_outcomes }}
    JOIN {{ attach_sla_policy }} USING (enquiry_id)
    JOIN {{ distinct_enquiries }} USING (enquiry_id)
)
SELECT enquiry_id, 'hold_expired' AS timer, hotel_code, deadline AS due_at
FROM holds
WHERE outcome = 'expired'
UNION ALL
SELECT holds.enquiry_id, 'approval_overdue', hotel_code, approval_due
FROM holds ANTI JOIN {{ counted_follow_ups }} f
    ON f.enquiry_id = holds.enquiry_id AND action = 'approve' AND acted_at <= approval_due
WHERE approval_due <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
    AND (closed_at <= approval_due) IS NOT TRUE
