WITH flags AS (
    SELECT bill_to, item_id, min(report_month) AS flagged_month
    FROM monthly_pairs
    WHERE category = 'Basement'
    GROUP BY ALL
),
sums AS (
    SELECT
        flags.*,
        sum(quantity) FILTER (invoiced_utc < flagged_month) AS old_units,
        sum(quantity) FILTER (invoiced_utc >= flagged_month) AS new_units,
        sum(amount_cents) FILTER (invoiced_utc < flagged_month) AS old_cents,
        sum(amount_cents) FILTER (invoiced_utc >= flagged_month) AS new_cents
    FROM flags
    LEFT JOIN invoiced
        ON invoiced.bill_to = flags.bill_to AND invoiced.item_id = flags.item_id
        AND quantity > 0 AND amount_cents > 0
        AND invoiced_utc >= flagged_month - 90 AND invoiced_utc < flagged_month + 90
    GROUP BY ALL
)
SELECT
    bill_to, item_id, flagged_month,
    coalesce(old_units, 0)::BIGINT AS units_before,
    coalesce(new_units, 0)::BIGINT AS units_after,
    old_cents / old_units AS price_before,
    new_cents / new_units AS price_after,
    new_cents * old_units > old_cents * new_units AS raised
FROM sums
