SELECT
    reason,
    count(row_id) AS n_lines,
    coalesce(sum(sales), 0)::BIGINT AS gross_sales,
    coalesce(sum(to_floor), 0)::BIGINT AS opp_to_floor
FROM unnest(['missing_manager', 'excluded_category', 'out_of_scope', 'kept']) AS reasons (reason)
LEFT JOIN lines ON reason = CASE
    WHEN manager_email IS NULL THEN 'missing_manager'
    WHEN category = 'Others' THEN 'excluded_category'
    WHEN lower(rvp_name) IS DISTINCT FROM 'varnoquell, ilsabet' THEN 'out_of_scope'
    ELSE 'kept'
END
GROUP BY ALL
