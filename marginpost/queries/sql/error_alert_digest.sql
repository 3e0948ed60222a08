WITH reached AS (
    SELECT DISTINCT report_month, recipient_type, recipient_email, true AS was_sent
    FROM logged
    WHERE event_kind = 'sent'
)
SELECT
    report_month,
    coalesce(
        nullif(lower(trim(split_part(error_text, ':', 1), ' ')), ''), 'unknown'
    ) AS error_class,
    count(*) AS failures,
    count(DISTINCT (recipient_type, recipient_email))
        FILTER (recipient_email IS NOT NULL) AS recipients,
    count(DISTINCT (recipient_type, recipient_email))
        FILTER (recipient_email IS NOT NULL AND was_sent IS NULL) AS unreached,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at
FROM logged LEFT JOIN reached USING (report_month, recipient_type, recipient_email)
WHERE event_kind = 'failed'
GROUP BY ALL
