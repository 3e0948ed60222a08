WITH cells AS (
    SELECT manager_email, measure, cell, number IS NOT NULL AS is_plain, count(*) AS n
    FROM lines UNPIVOT INCLUDE NULLS (
        (cell, number) FOR measure IN (
            (gross_sales, gross_sales_number) AS gross_sales,
            (opp_to_floor, opp_to_floor_number) AS opp_to_floor,
            (opp_to_target, opp_to_target_number) AS opp_to_target,
            (comm_margin, comm_margin_number) AS comm_margin,
            (last_comm_margin, last_comm_margin_number) AS last_comm_margin,
            (floor_margin, floor_margin_number) AS floor_margin,
            (target_margin, target_margin_number) AS target_margin,
            (start_margin, start_margin_number) AS start_margin,
            (customer_margin, customer_margin_number) AS customer_margin
        )
    )
    GROUP BY ALL
)
SELECT
    manager_email, measure,
    sum(if(cell IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(is_plain, n, 0))::BIGINT AS n_plain,
    sum(if(cell IS NOT NULL AND NOT is_plain, n, 0))::BIGINT AS n_unparsed,
    sum(if(regexp_matches(cell, '[0-9]') AND NOT is_plain, n, 0))::BIGINT AS n_with_digits,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL AND NOT is_plain) AS commonest_text
FROM cells
GROUP BY ALL
