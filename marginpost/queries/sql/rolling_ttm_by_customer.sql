WITH sold AS (SELECT *, date_trunc('month', invoiced_utc) AS month FROM invoiced),
calendar AS (
    SELECT bill_to, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS this_month
    FROM sold
    WHERE bill_to IS NOT NULL
    GROUP BY bill_to
)
SELECT
    calendar.bill_to,
    this_month::DATE AS sales_month,
    coalesce(sum(amount_cents) FILTER (month = this_month), 0)::BIGINT AS month_cents,
    coalesce(sum(amount_cents), 0)::BIGINT AS ttm_cents,
    coalesce(
        sum(amount_cents) FILTER (posted_utc < this_month + INTERVAL 1 MONTH), 0
    )::BIGINT AS ttm_at_close_cents
FROM calendar
LEFT JOIN sold
    ON sold.bill_to = calendar.bill_to
    AND month BETWEEN this_month - INTERVAL 11 MONTH AND this_month
GROUP BY calendar.bill_to, this_month
