SELECT
    lower(rvp_name) AS rvp,
    category,
    row_id IN (
        SELECT row_id FROM kept JOIN served_managers USING (manager_name)
    ) AS reaches_manager,
    row_id IN (SELECT row_id FROM kept JOIN served_reps USING (rep_email)) AS reaches_rep,
    count(*) AS n_lines,
    sum(sales)::BIGINT AS gross_sales,
    sum(to_floor)::BIGINT AS opp_to_floor
FROM lines
WHERE category IN ('Basement', 'Attic')
GROUP BY 1, 2, 3, 4
