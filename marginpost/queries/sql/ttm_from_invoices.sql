SELECT
    bill_to, item_id,
    count(*) AS n_lines,
    coalesce(sum(amount_cents), 0)::BIGINT AS sales_cents,
    sum(amount_cents - cost_cents)
        / nullif(greatest(sum(amount_cents) FILTER (cost_cents IS NOT NULL), 0), 0) AS comm_margin,
    last(
        (amount_cents - cost_cents) / nullif(amount_cents, 0) ORDER BY invoiced_at, invoice_line_id
    ) FILTER (amount_cents > 0 AND cost_cents IS NOT NULL) AS last_comm_margin,
    max(invoiced_utc)::DATE AS last_trans_date
FROM invoiced
WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
    AND invoiced_utc >= DATE '2024-03-01' AND invoiced_utc < DATE '2025-03-01'
GROUP BY ALL
