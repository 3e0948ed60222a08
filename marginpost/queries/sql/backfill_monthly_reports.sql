WITH kept_then AS (
    SELECT * FROM past WHERE manager_email IS NOT NULL AND category IS DISTINCT FROM 'Others'
),
managers_then AS (
    SELECT report_month, manager_email AS recipient_email, manager_name
    FROM kept_then
    GROUP BY report_month, manager_email, manager_name
    QUALIFY min(extract_row_id)
        = max(min(extract_row_id)) OVER (PARTITION BY report_month, manager_email)
)
SELECT
    report_month, recipient_email, manager_name,
    strftime(report_month, '%b, %Y') AS period_label,
    manager_name || ': Pricing Report ' || period_label AS subject,
    count(DISTINCT rep_name) FILTER (category = 'Basement') AS basement_reps,
    sum(if(category = 'Basement' AND rep_name IS NOT NULL, to_floor, 0))::BIGINT AS basement_opp,
    sum(if(category = 'Attic' AND rep_name IS NOT NULL, sales, 0))::BIGINT AS attic_sales
FROM managers_then JOIN kept_then USING (report_month, manager_name)
WHERE manager_name <> ''
GROUP BY report_month, recipient_email, manager_name
