SELECT
    raw.* REPLACE (
        item_id AS item_no,
        sales AS gross_sales,
        to_floor AS opp_to_floor,
        to_target AS opp_to_target,
        coalesce(comm_milli, 0) / 1000 AS comm_margin,
        coalesce(last_comm_milli, 0) / 1000 AS last_comm_margin,
        coalesce(floor_milli, 0) / 1000 AS floor_margin,
        coalesce(target_milli, 0) / 1000 AS target_margin,
        coalesce(start_milli, 0) / 1000 AS start_margin,
        coalesce(customer_milli, 0) / 1000 AS customer_margin
    )
FROM pricing_lines AS raw JOIN lines ON raw.row_id = lines.row_id
