SELECT
    bill_to,
    invoiced_utc::DATE AS sales_day,
    count(*) AS n_lines,
    count(*) FILTER (posted_utc > invoiced_utc + INTERVAL 24 HOUR) AS late_lines,
    coalesce(sum(amount_cents), 0)::BIGINT AS sales_cents,
    sum(amount_cents - cost_cents)
        / nullif(greatest(sum(amount_cents) FILTER (cost_cents IS NOT NULL), 0), 0) AS margin
FROM invoiced
WHERE bill_to IS NOT NULL
GROUP BY ALL
