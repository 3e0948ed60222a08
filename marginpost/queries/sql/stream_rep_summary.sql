SELECT
    report_month, manager_email, category, rep_name,
    count(*) AS n_lines,
    sum(sales)::BIGINT AS gross_sales,
    sum(to_floor)::BIGINT AS opp_to_floor,
    sum(to_target)::BIGINT AS opp_to_target
FROM past
WHERE manager_email IS NOT NULL AND category IN ('Basement', 'Attic') AND rep_name IS NOT NULL
GROUP BY ALL
