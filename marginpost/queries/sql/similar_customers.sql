WITH baskets AS (
    SELECT bill_to, item_id, count(*) OVER (PARTITION BY bill_to) AS size
    FROM (SELECT DISTINCT bill_to, item_id FROM lines WHERE item_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT
    a.bill_to AS bill_to_a,
    b.bill_to AS bill_to_b,
    count(*) AS shared_items,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM baskets AS a JOIN baskets AS b ON a.item_id = b.item_id AND a.bill_to < b.bill_to
GROUP BY a.bill_to, b.bill_to, a.size, b.size
HAVING similarity >= 0.5
