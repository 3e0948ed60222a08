SELECT
    recipient_email, category,
    row_number() OVER (
        PARTITION BY recipient_email, category ORDER BY sum(importance) DESC, rep_name
    ) AS row_no,
    rep_name,
    sum(sales)::BIGINT AS gross_sales,
    (sum(to_floor) FILTER (category = 'Basement'))::BIGINT AS opp_to_floor,
    (sum(to_target) FILTER (category = 'Basement'))::BIGINT AS opp_to_target
FROM managers JOIN reported USING (manager_name)
WHERE rep_name IS NOT NULL
GROUP BY recipient_email, category, rep_name
