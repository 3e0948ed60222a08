SELECT
    lines.bill_to, item_id,
    count(*) AS n_lines,
    count(DISTINCT content) AS n_variants,
    count(DISTINCT [category]) AS n_categories,
    max(row_id) AS last_row_id,
    (sum(sales) - arg_max(sales, row_id))::BIGINT AS excess_sales
FROM lines
JOIN (SELECT row_id, row(*COLUMNS(* EXCLUDE (row_id))) AS content FROM pricing_lines) USING (row_id)
WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
