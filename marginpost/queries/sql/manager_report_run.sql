WITH in_scope AS (SELECT * FROM kept WHERE lower(rvp_name) = 'varnoquell, ilsabet'),
listed AS (
    SELECT manager_email AS recipient_email, manager_name
    FROM in_scope
    GROUP BY manager_email, manager_name
    QUALIFY min(row_id) = max(min(row_id)) OVER (PARTITION BY manager_email)
)
SELECT
    recipient_email, manager_name,
    'review@example.com' AS to_email,
    manager_name || ': Pricing Report Mar, 2025' AS subject,
    regexp_replace(manager_name, '[/\\:*?"<>|]', '_', 'g')
        || '_Manager_Report_Mar, 2025.xlsx' AS attachment_name,
    count(*) FILTER (category = 'Basement') AS basement_lines,
    count(*) FILTER (category = 'Attic') AS attic_lines,
    sum(if(category = 'Basement' AND rep_name IS NOT NULL, to_floor, 0))::BIGINT AS basement_opp,
    sum(if(category = 'Attic' AND rep_name IS NOT NULL, sales, 0))::BIGINT AS attic_sales
FROM listed JOIN in_scope USING (manager_name)
WHERE manager_name <> ''
    AND lower(manager_name) NOT IN (SELECT entry FROM excluded WHERE list_name = 'name')
    AND lower(recipient_email) NOT IN (SELECT entry FROM excluded WHERE list_name = 'email')
GROUP BY recipient_email, manager_name
