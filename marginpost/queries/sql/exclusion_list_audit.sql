WITH spellings AS (
    SELECT 'name' AS kind, lower(manager_name) AS text FROM managers
    UNION ALL SELECT 'email', lower(recipient_email) FROM managers
),
entries AS (
    SELECT DISTINCT
        *,
        (
            SELECT list(kind ORDER BY kind)
            FROM spellings
            WHERE trim(text, ' ') = trim(lower(entry_text), ' ')
        ) AS resembled
    FROM recipient_exclusions
)
SELECT
    list_name, entry_text,
    CASE
        WHEN resembled IS NULL THEN 'no_match'
        WHEN EXISTS (FROM spellings WHERE kind = list_name AND text = lower(entry_text))
        THEN 'in_effect'
        WHEN list_contains(resembled, list_name) THEN 'padded'
        WHEN list_name IN ('name', 'email') THEN 'wrong_list'
        ELSE 'unknown_list'
    END AS finding,
    coalesce(len(resembled), 0) AS n_managers
FROM entries
