WITH items AS (
    SELECT manager_email, bill_to, item_id, bool_or(category = 'Basement') AS in_basement
    FROM reported
    GROUP BY ALL
)
SELECT
    manager_email, invoice_line_id, bill_to, item_id, in_basement, invoiced_at, quantity,
    amount_cents,
    row_number() OVER (
        PARTITION BY manager_email, bill_to, item_id ORDER BY invoiced_at DESC, invoice_line_id DESC
    ) AS recency_no
FROM items JOIN invoiced USING (bill_to, item_id)
WHERE invoiced_utc >= DATE '2024-03-01' AND invoiced_utc < DATE '2025-03-01'
