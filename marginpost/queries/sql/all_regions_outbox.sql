WITH mentions (scope, recipient_type, email, name, served_by, row_id, category) AS (
    SELECT lower(rvp_name), 'manager', manager_email, manager_name, manager_name, row_id, category
    FROM kept
    UNION ALL
    SELECT lower(rvp_name), 'sales_rep', rep_email, rep_name, rep_email, row_id, category FROM kept
),
people AS (
    SELECT scope, recipient_type, email, name, served_by
    FROM mentions
    WHERE scope IS NOT NULL AND email IS NOT NULL
    GROUP BY scope, recipient_type, email, name, served_by
    QUALIFY min(row_id) = max(min(row_id)) OVER (PARTITION BY scope, recipient_type, email)
)
SELECT
    scope, recipient_type,
    people.email AS recipient_email,
    people.name AS recipient_name,
    'Mar, 2025' AS period_label,
    'pricing@example.com' AS from_email,
    people.name || ': Pricing Report Mar, 2025' AS subject,
    count(*) FILTER (category IN ('Basement', 'Attic')) AS report_lines
FROM people JOIN mentions USING (scope, recipient_type, served_by)
WHERE people.name <> ''
    AND (
        recipient_type = 'sales_rep'
        OR (
            lower(people.name) NOT IN (SELECT entry FROM excluded WHERE list_name = 'name')
            AND lower(people.email) NOT IN (SELECT entry FROM excluded WHERE list_name = 'email')
        )
    )
GROUP BY scope, recipient_type, people.email, people.name
