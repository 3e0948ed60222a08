WITH march AS (
    SELECT recipient_email AS mailbox, event_kind
    FROM logged
    WHERE recipient_type = 'manager' AND report_month = DATE '2025-03-01'
),
sizes AS (SELECT manager_name, count(*) AS n FROM reported GROUP BY ALL)
SELECT
    recipient_email, manager_name,
    CASE
        WHEN bool_or(event_kind = 'sent') THEN 'skip'
        WHEN bool_or(event_kind = 'failed') THEN 'retry'
        ELSE 'first_try'
    END AS action,
    count(*) FILTER (event_kind = 'failed') AS failures,
    coalesce(max(n), 0) AS report_lines
FROM served_managers
LEFT JOIN sizes USING (manager_name)
LEFT JOIN march ON mailbox = lower(recipient_email)
GROUP BY recipient_email, manager_name
