SELECT
    4 - bit_count(grouping(vp_email, rvp_email, manager_email, rep_email))::BIGINT AS depth,
    vp_email, rvp_email, manager_email, rep_email,
    count(*) AS n_lines,
    count(DISTINCT bill_to) AS customers,
    sum(if(category = 'Basement', sales, 0))::BIGINT AS basement_sales,
    sum(if(category = 'Attic', sales, 0))::BIGINT AS attic_sales,
    sum(if(category = 'Basement', to_floor, 0))::BIGINT AS basement_opp
FROM reported
GROUP BY ROLLUP (vp_email, rvp_email, manager_email, rep_email)
HAVING count(*) > 0
