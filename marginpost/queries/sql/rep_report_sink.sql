SELECT
    rep_email AS recipient_email,
    if(category = 'Basement', 1, 2)::BIGINT AS sheet_no,
    category AS sheet_name,
    count(row_id) AS n_rows,
    coalesce(sum(sales), 0)::BIGINT AS gross_sales,
    first(row_id ORDER BY importance DESC, row_id) AS first_row_id,
    last(row_id ORDER BY importance DESC, row_id) AS last_row_id
FROM (SELECT *, unnest(['Basement', 'Attic']) AS category FROM served_reps)
LEFT JOIN reported USING (rep_email, category)
GROUP BY rep_email, category
