WITH actions AS {{ counted_follow_ups }},
holds AS (
    SELECT *,
        extension_hours IS NOT NULL AND EXISTS (
            SELECT 1 FROM actions a
            WHERE a.enquiry_id = h.enquiry_id AND action = 'extend' AND acted_at <= hold_expires_at
        ) AS extended
    FROM {{ attach_sla_policy }} h
    WHERE hold_expires_at IS NOT NULL
), deadlines AS (
    SELECT enquiry_id, extended,
        hold_expires_at + to_hours(if(extended, extension_hours, 0)) AS deadline,
        deadline <= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS is_over
    FROM holds
), decisions AS (
    SELECT enquiry_id, action, acted_at
    FROM actions JOIN deadlines USING (enquiry_id)
    WHERE action IN ('cancel', 'confirm') AND acted_at <= deadline
    QUALIFY row_number() OVER (PARTITION BY enquiry_id ORDER BY acted_at, action) = 1
)
SELECT enquiry_id, extended, deadline,
    CASE
        WHEN action = 'cancel' THEN 'cancelled'
        WHEN action = 'confirm' THEN 'confirmed'
        WHEN is_over THEN 'expired'
        ELSE 'open'
    END AS outcome,
    coalesce(acted_at, if(is_over, deadline, NULL)) AS closed_at
FROM deadlines LEFT JOIN decisions USING (enquiry_id)
