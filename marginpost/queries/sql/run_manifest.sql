WITH received AS (
    SELECT
        recipient_email, manager_name,
        count(row_id) AS report_lines,
        count(*) FILTER (manager_email <> recipient_email) AS foreign_lines,
        count(row_id)
            FILTER (NOT regexp_full_match(coalesce(item_id, ''), '\d+')) AS odd_item_lines,
        greatest(
            count(*) FILTER (category = 'Basement'), count(*) FILTER (category = 'Attic')
        ) > 1048575 AS too_large
    FROM managers LEFT JOIN reported USING (manager_name)
    GROUP BY ALL
),
lost AS (
    SELECT recipient_email, count(*) AS n
    FROM managers JOIN reported ON manager_email = recipient_email
    WHERE (managers.manager_name = reported.manager_name) IS NOT TRUE
    GROUP BY ALL
)
SELECT
    recipient_email, manager_name,
    CASE
        WHEN coalesce(manager_name, '') = '' THEN 'no_name'
        WHEN recipient_email NOT IN (SELECT recipient_email FROM served_managers) THEN 'excluded'
        WHEN report_lines = 0 THEN 'no_data'
        ELSE 'ready'
    END AS status,
    report_lines, foreign_lines, coalesce(n, 0) AS lost_lines, odd_item_lines, too_large
FROM received LEFT JOIN lost USING (recipient_email)
