WITH mentions AS (
    SELECT 'manager' AS recipient_type, manager_email AS recipient_email, row_id
    FROM lines
    WHERE manager_email IS NOT NULL
    UNION ALL SELECT 'sales_rep', rep_email, row_id FROM lines
)
SELECT
    recipient_type, recipient_email,
    CASE
        WHEN recipient_email IS NULL THEN 'no_address'
        WHEN count(kept.row_id) = 0 THEN 'all_dropped'
        ELSE 'no_report_lines'
    END AS reason,
    count(*) AS raw_lines
FROM mentions
LEFT JOIN kept ON kept.row_id = mentions.row_id
LEFT JOIN reported ON reported.row_id = mentions.row_id
GROUP BY recipient_type, recipient_email
HAVING recipient_email IS NULL OR count(reported.row_id) = 0
