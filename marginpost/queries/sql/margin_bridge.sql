WITH years AS (
    SELECT
        bill_to, item_id, invoiced_utc >= DATE '2024-03-01' AS is_current,
        sum(quantity) AS units, sum(amount_cents) AS amount, sum(cost_cents) AS cost
    FROM invoiced
    WHERE quantity > 0 AND bill_to IS NOT NULL AND item_id IS NOT NULL
        AND amount_cents IS NOT NULL AND cost_cents IS NOT NULL
        AND invoiced_utc >= DATE '2023-03-01' AND invoiced_utc < DATE '2025-03-01'
    GROUP BY ALL
),
items AS (
    SELECT
        bill_to, b.amount, b.cost,
        a.amount - a.cost AS before, b.amount - b.cost AS after,
        a.amount * b.units // a.units AS restated_amount,
        a.cost * b.units // a.units AS restated_cost
    FROM (FROM years WHERE NOT is_current) AS a
    FULL JOIN (FROM years WHERE is_current) AS b USING (bill_to, item_id)
)
SELECT
    bill_to,
    coalesce(sum(before), 0)::BIGINT AS prior_profit,
    coalesce(sum(after), 0)::BIGINT AS current_profit,
    coalesce(sum(after) FILTER (before IS NULL), 0)::BIGINT AS new_items,
    coalesce(-sum(before) FILTER (after IS NULL), 0)::BIGINT AS lost_items,
    coalesce(sum(amount - restated_amount), 0)::BIGINT AS price_effect,
    coalesce(sum(restated_cost - cost), 0)::BIGINT AS cost_effect,
    coalesce(sum(restated_amount - restated_cost - before), 0)::BIGINT AS volume_effect
FROM items
GROUP BY bill_to
