SELECT
    manager_email, category,
    count(*) AS n_lines,
    count(change_id) AS corrected_lines,
    sum(sales)::BIGINT AS gross_sales,
    sum(to_floor)::BIGINT AS opp_to_floor
FROM corrected
WHERE manager_email IS NOT NULL AND category IN ('Basement', 'Attic')
GROUP BY ALL
