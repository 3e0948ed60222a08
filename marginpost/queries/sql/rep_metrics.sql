SELECT
    rep_email,
    count(*) FILTER (category = 'Basement') AS basement_count,
    count(*) FILTER (category = 'Attic') AS attic_count,
    sum(if(category = 'Basement', sales, 0))::BIGINT AS basement_sales,
    sum(if(category = 'Attic', sales, 0))::BIGINT AS attic_sales,
    sum(to_floor)::BIGINT AS opp_to_floor
FROM kept
WHERE rep_email IS NOT NULL
GROUP BY ALL
