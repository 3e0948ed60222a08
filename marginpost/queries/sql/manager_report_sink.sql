WITH teams AS (
    SELECT
        manager_name, category, rep_name,
        count(*) AS n_lines, sum(sales) AS sales, sum(importance) AS importance
    FROM reported
    GROUP BY ALL
),
served AS (
    SELECT *
    FROM (SELECT *, unnest(['Basement', 'Attic']) AS category FROM managers)
    LEFT JOIN teams USING (manager_name, category)
    WHERE manager_name <> ''
)
SELECT
    recipient_email,
    if(category = 'Basement', 1, 2)::BIGINT AS sheet_no,
    category || ' Summary' AS sheet_name,
    count(rep_name) + least(count(n_lines), 1) AS n_rows,
    sum(if(rep_name IS NULL, 0, sales))::BIGINT AS gross_sales,
    any_value(rep_name ORDER BY importance DESC, rep_name) AS first_rep
FROM served
GROUP BY recipient_email, category
UNION ALL
SELECT
    recipient_email, if(category = 'Basement', 3, 4), category,
    coalesce(sum(n_lines), 0)::BIGINT, coalesce(sum(sales), 0)::BIGINT, min(rep_name)
FROM served
GROUP BY recipient_email, category
