SELECT
    row_number() OVER (ORDER BY min(seen)) AS entry_no,
    rep_email,
    last(rep_name ORDER BY seen) AS rep_name,
    count(*) AS n_names,
    min(seen) AS first_row_id
FROM rep_pairs
GROUP BY rep_email
