WITH states AS (
    SELECT
        report_month, bill_to, item_id, to_floor,
        if(category IN ('Basement', 'Attic', 'Others'), category, 'unlabelled') AS state
    FROM monthly_pairs
),
earlier AS (SELECT * REPLACE ((report_month + INTERVAL 1 MONTH)::DATE AS report_month) FROM states)
SELECT
    report_month,
    coalesce(earlier.state, 'absent') AS from_state,
    coalesce(states.state, 'absent') AS to_state,
    count(*) AS n_pairs,
    sum(coalesce(states.to_floor, 0) - coalesce(earlier.to_floor, 0))::BIGINT AS opp_change
FROM earlier FULL JOIN states USING (report_month, bill_to, item_id)
WHERE report_month IN (SELECT report_month FROM states INTERSECT SELECT report_month FROM earlier)
GROUP BY ALL
