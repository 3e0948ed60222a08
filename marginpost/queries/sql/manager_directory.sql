SELECT
    manager_email,
    last(manager_name ORDER BY seen) AS manager_name,
    count(*) AS n_names,
    min(seen) AS first_row_id,
    row_number() OVER (ORDER BY min(seen)) AS entry_no
FROM manager_pairs
GROUP BY manager_email
