WITH items AS (
    SELECT
        rep_name, category, item_desc, false AS is_total, sum(sales) AS sales,
        sum(to_floor) AS to_floor, sum(to_target) AS to_target, sum(importance) AS importance
    FROM reported
    WHERE rep_name IS NOT NULL AND item_desc IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT
        rep_name, category, 'Total', true,
        coalesce(sum(sales), 0), coalesce(sum(to_floor), 0), coalesce(sum(to_target), 0), 0
    FROM (SELECT DISTINCT rep_name, unnest(['Basement', 'Attic']) AS category FROM kept)
    LEFT JOIN items USING (rep_name, category)
    WHERE rep_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    rep_name, category,
    row_number() OVER (
        PARTITION BY rep_name, category ORDER BY is_total, importance DESC, item_desc
    ) AS row_no,
    item_desc, is_total,
    sales::BIGINT AS gross_sales,
    if(category = 'Basement', to_floor, NULL)::BIGINT AS opp_to_floor,
    if(category = 'Basement', to_target, NULL)::BIGINT AS opp_to_target
FROM (FROM items UNION ALL FROM totals)
