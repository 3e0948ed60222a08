WITH RECURSIVE
basement AS (
    SELECT bill_to, item_id, report_month, rep_email, to_floor
    FROM monthly_pairs
    WHERE category = 'Basement'
),
streaks AS (
    SELECT *, report_month AS first_month
    FROM basement
    WHERE (bill_to, item_id, (report_month - INTERVAL 1 MONTH)::DATE)
        NOT IN (SELECT (bill_to, item_id, report_month) FROM basement)
    UNION ALL
    SELECT basement.*, first_month
    FROM streaks JOIN basement
        ON basement.bill_to = streaks.bill_to AND basement.item_id = streaks.item_id
        AND basement.report_month = streaks.report_month + INTERVAL 1 MONTH
)
SELECT
    bill_to, item_id, first_month,
    max(report_month) AS last_month,
    count(*) AS n_months,
    last(rep_email ORDER BY report_month) AS rep_email,
    last(to_floor ORDER BY report_month) AS opp_to_floor,
    max(report_month) = (SELECT max(report_month) FROM past) AS ongoing
FROM streaks
GROUP BY bill_to, item_id, first_month
HAVING count(*) >= 3
