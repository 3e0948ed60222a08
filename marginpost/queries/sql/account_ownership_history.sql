WITH owners AS (
    SELECT
        bill_to, report_month, lower(rep_email) AS rep_email, lower(manager_email) AS manager_email
    FROM past
    WHERE bill_to IS NOT NULL AND rep_email IS NOT NULL AND manager_email IS NOT NULL
    QUALIFY extract_row_id = max(extract_row_id) OVER (PARTITION BY bill_to, report_month)
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY bill_to ORDER BY report_month) - row_number() OVER (
            PARTITION BY bill_to, rep_email, manager_email ORDER BY report_month
        ) AS run
    FROM owners
)
SELECT
    bill_to,
    min(report_month) AS valid_from,
    lead(min(report_month)) OVER (PARTITION BY bill_to ORDER BY min(report_month)) AS valid_to,
    rep_email, manager_email,
    count(*) AS months_seen
FROM runs
GROUP BY bill_to, rep_email, manager_email, run
