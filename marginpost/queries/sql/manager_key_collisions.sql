WITH line_groups AS (
    SELECT
        manager_email AS line_email, manager_name AS line_name,
        count(*) AS n_lines, sum(sales)::BIGINT AS gross_sales
    FROM kept
    GROUP BY ALL
)
SELECT recipient_email, line_email, line_name, 'foreign' AS kind, n_lines, gross_sales
FROM managers JOIN line_groups ON line_name = manager_name AND line_email <> recipient_email
UNION ALL
SELECT recipient_email, line_email, line_name, 'lost', n_lines, gross_sales
FROM managers JOIN line_groups ON line_email = recipient_email
WHERE (line_name = manager_name) IS NOT TRUE
