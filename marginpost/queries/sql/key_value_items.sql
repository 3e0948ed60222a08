SELECT
    bill_to, item_id,
    row_number() OVER ranking AS rank_no,
    sum(sales)::BIGINT AS spend,
    sum(sales) / sum(sum(sales)) OVER customer AS spend_share,
    count(*) FILTER (category = 'Attic') > 0 AS in_attic
FROM lines
WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
GROUP BY bill_to, item_id
HAVING sum(sales) > 0
WINDOW
    customer AS (PARTITION BY bill_to),
    ranking AS (PARTITION BY bill_to ORDER BY sum(sales) DESC, item_id)
QUALIFY 5 * (sum(sum(sales)) OVER ranking - sum(sales)) < 4 * sum(sum(sales)) OVER customer
