WITH served AS (SELECT * FROM managers JOIN reported USING (manager_name)),
summary AS (
    SELECT
        recipient_email, manager_name, category, rep_name, false AS is_total,
        sum(sales) AS sales, sum(to_floor) AS to_floor, sum(importance) AS importance
    FROM served
    WHERE rep_name IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT
        recipient_email, manager_name, category, 'Total', true,
        sum(if(rep_name IS NULL, 0, sales)), sum(if(rep_name IS NULL, 0, to_floor)), 0
    FROM served
    GROUP BY ALL
)
SELECT
    recipient_email, manager_name, category,
    row_number() OVER (
        PARTITION BY recipient_email, category ORDER BY is_total, importance DESC, rep_name
    ) AS row_no,
    rep_name, is_total,
    sales::BIGINT AS gross_sales,
    if(category = 'Basement', to_floor, NULL)::BIGINT AS opp_to_floor
FROM summary
