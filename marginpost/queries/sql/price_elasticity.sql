WITH points AS (
    SELECT *, ln(amount_cents / quantity) AS x, ln(quantity) AS y
    FROM invoiced
    WHERE item_id IS NOT NULL AND quantity > 0 AND amount_cents > 0
)
SELECT
    item_id,
    count(*) AS n_lines,
    sum(amount_cents) / sum(quantity) AS mean_price_cents,
    if(var_pop(x) >= 0.0001, regr_slope(y, x), NULL) AS elasticity,
    if(var_pop(x) >= 0.0001, regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY ALL
HAVING count(*) >= 10
