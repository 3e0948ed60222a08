WITH floors AS (SELECT * FROM monthly_pairs WHERE abs(floor_margin_number) <= 1)
SELECT
    invoice_line_id, bill_to, item_id,
    report_month AS floor_month,
    floor_milli,
    (floor_milli * amount_cents - 1000 * (amount_cents - cost_cents)) / 1000 AS shortfall_cents,
    rep_email
FROM invoiced JOIN floors USING (bill_to, item_id)
WHERE report_month <= invoiced_utc AND amount_cents > 0
QUALIFY report_month = max(report_month) OVER (PARTITION BY invoice_line_id) AND shortfall_cents > 0
