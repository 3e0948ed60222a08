WITH figures AS (
    SELECT
        report_month, manager_email,
        sum(if(category = 'Basement', to_floor, 0))::BIGINT AS basement_opp
    FROM monthly_pairs
    WHERE manager_email IS NOT NULL
    GROUP BY ALL
)
SELECT
    figures.*,
    figures.basement_opp - previous.basement_opp AS opp_change,
    avg(figures.basement_opp) OVER (
        PARTITION BY figures.manager_email
        ORDER BY figures.report_month RANGE INTERVAL 2 MONTH PRECEDING
    ) AS mean_3m,
    rank() OVER (PARTITION BY figures.report_month ORDER BY figures.basement_opp DESC) AS rank_no
FROM figures
LEFT JOIN figures AS previous
    ON previous.manager_email = figures.manager_email
    AND previous.report_month = figures.report_month - INTERVAL 1 MONTH
