SELECT
    row_id,
    CASE
        WHEN manager_email IS NULL THEN 'missing_manager'
        WHEN category = 'Others' THEN 'excluded_category'
        ELSE 'clean'
    END AS route,
    category, manager_email, item_id,
    sales AS gross_sales,
    to_floor AS opp_to_floor,
    coalesce(comm_milli, 0) / 1000 AS comm_margin
FROM lines
