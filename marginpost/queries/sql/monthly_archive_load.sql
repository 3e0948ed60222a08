WITH loaded AS (
    SELECT * REPLACE (extract_row_id AS row_id) FROM past WHERE report_month <> DATE '2025-03-01'
    UNION ALL SELECT * REPLACE (DATE '2025-03-01' AS report_month) FROM lines
)
SELECT
    report_month, bill_to, item_id,
    count(*) OVER pair AS versions,
    category, rep_email, manager_email,
    sales AS gross_sales,
    to_floor AS opp_to_floor,
    coalesce(comm_milli, 0) / 1000 AS comm_margin
FROM loaded
WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
WINDOW pair AS (PARTITION BY report_month, bill_to, item_id)
QUALIFY row_id = max(row_id) OVER pair
