WITH entries (summary_kind, owner, category, member, name, visibility) AS (
    SELECT 'team', manager_email, category, rep_name, manager_name, item_visibility FROM reported
    UNION ALL SELECT 'rep', rep_email, category, '', rep_name, item_visibility FROM reported
    UNION ALL SELECT 'item', rep_name, category, item_desc, rep_name, item_visibility FROM reported
)
SELECT
    summary_kind, owner, category, member,
    count(name) AS n_lines,
    count(*) FILTER (visibility IN ('Medium', 'High')) AS visible_lines
FROM entries
WHERE owner IS NOT NULL AND member IS NOT NULL
GROUP BY ALL
