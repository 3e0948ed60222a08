SELECT
    queued.log_id, report_month, recipient_type, recipient_email,
    queued.logged_at AS queued_at,
    count(*) FILTER (later.event_kind = 'failed') AS failures
FROM logged AS queued JOIN logged AS later USING (report_month, recipient_type, recipient_email)
WHERE queued.event_kind = 'queued'
    AND epoch_us(later.logged_at) - epoch_us(queued.logged_at) BETWEEN 0 AND 60 * 60e6
GROUP BY ALL
HAVING NOT bool_or(later.event_kind = 'sent')
