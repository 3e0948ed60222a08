SELECT
    report_month, recipient_type, recipient_email,
    CASE
        WHEN bool_or(event_kind = 'sent') THEN 'sent'
        WHEN bool_or(event_kind = 'failed') THEN 'failed'
        ELSE 'pending'
    END AS status,
    count(*) FILTER (event_kind = 'sent') AS sends,
    count(*) FILTER (event_kind = 'failed') AS failures,
    min(logged_at) FILTER (event_kind = 'queued') AS first_queued_at,
    min(logged_at) FILTER (event_kind = 'sent') AS first_sent_at,
    last(error_text ORDER BY logged_at, log_id) FILTER (event_kind = 'failed') AS last_error
FROM logged
WHERE recipient_email IS NOT NULL
GROUP BY ALL
