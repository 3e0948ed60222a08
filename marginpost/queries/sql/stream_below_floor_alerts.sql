WITH last_lines AS (
    SELECT * FROM lines QUALIFY row_id = max(row_id) OVER (PARTITION BY bill_to, item_id)
)
SELECT
    invoice_line_id, invoiced_at, rep_email, bill_to, item_id, floor_milli,
    (amount_cents - cost_cents) / amount_cents AS margin
FROM invoiced JOIN last_lines USING (bill_to, item_id)
WHERE category = 'Basement' AND rep_email IS NOT NULL AND abs(floor_margin_number) <= 1
    AND amount_cents > 0 AND 1000 * (amount_cents - cost_cents) < floor_milli * amount_cents
