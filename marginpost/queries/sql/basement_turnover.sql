WITH states AS (
    SELECT false AS is_now, * FROM monthly_pairs WHERE report_month = DATE '2025-02-01'
    UNION ALL
    SELECT true, *
    FROM lines
    WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY bill_to, item_id)
),
items AS (
    SELECT
        last(manager_email ORDER BY is_now) AS manager_email,
        bool_or(is_now) AS is_listed,
        sum(to_floor) FILTER (category = 'Basement' AND NOT is_now) AS old_opp,
        sum(to_floor) FILTER (category = 'Basement' AND is_now) AS new_opp
    FROM states
    GROUP BY bill_to, item_id
    HAVING bool_or(category = 'Basement')
)
SELECT
    manager_email,
    CASE
        WHEN NOT is_listed THEN 'dropped'
        WHEN new_opp IS NULL THEN 'resolved'
        WHEN old_opp IS NULL THEN 'new'
        ELSE 'continuing'
    END AS movement,
    count(*) AS n_items,
    coalesce(sum(old_opp), 0)::BIGINT AS opp_before,
    coalesce(sum(new_opp), 0)::BIGINT AS opp_now
FROM items
GROUP BY ALL
