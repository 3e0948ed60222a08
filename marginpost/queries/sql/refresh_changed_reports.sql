WITH versions AS (
    SELECT
        is_after, row_id, manager_email, category, to_floor,
        row(*COLUMNS(* EXCLUDE (is_after, source, change_id, changed_at, op))) AS content
    FROM (SELECT false AS is_after, * FROM lines UNION ALL SELECT true, * FROM corrected)
    WHERE manager_email IS NOT NULL AND category IN ('Basement', 'Attic')
),
compared AS (
    SELECT
        manager_email, category, row_id,
        bool_and(is_after) AS is_added,
        bool_and(NOT is_after) AS is_removed,
        count(DISTINCT content) > 1 AS is_edited,
        sum(if(is_after, 0, to_floor)) AS old_opp,
        sum(if(is_after, to_floor, 0)) AS new_opp
    FROM versions
    GROUP BY ALL
)
SELECT
    manager_email, category,
    count(*) FILTER (is_added) AS added,
    count(*) FILTER (is_removed) AS removed,
    count(*) FILTER (is_edited) AS edited,
    sum(old_opp)::BIGINT AS opp_before,
    sum(new_opp)::BIGINT AS opp_after
FROM compared
GROUP BY ALL
HAVING added + removed + edited > 0
