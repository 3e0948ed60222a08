SELECT
    rep_email, category,
    row_number() OVER (PARTITION BY rep_email ORDER BY category) AS row_no,
    sum(sales)::BIGINT AS gross_sales,
    sum(to_floor)::BIGINT AS opp_to_floor,
    sum(to_target)::BIGINT AS opp_to_target
FROM kept
WHERE rep_email IS NOT NULL AND category IS NOT NULL
GROUP BY rep_email, category
