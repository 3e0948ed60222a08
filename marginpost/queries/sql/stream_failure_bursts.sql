WITH failed AS (
    SELECT
        *,
        epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (
            PARTITION BY recipient_email ORDER BY logged_at
        ) > 30 * 60e6 AS starts_burst
    FROM logged
    WHERE event_kind = 'failed' AND recipient_email IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_burst) OVER (
            PARTITION BY recipient_email ORDER BY logged_at
        ) AS burst
    FROM failed
)
SELECT recipient_email, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS failures
FROM numbered
GROUP BY recipient_email, burst
