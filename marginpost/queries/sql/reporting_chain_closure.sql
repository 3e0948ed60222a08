WITH RECURSIVE
mentioned (below, above) AS (
    SELECT lower(rep_email), lower(manager_email) FROM pricing_lines
    UNION SELECT lower(manager_email), lower(rvp_email) FROM pricing_lines
    UNION SELECT lower(rvp_email), lower(vp_email) FROM pricing_lines
),
links AS (SELECT * FROM mentioned WHERE below <> '' AND above <> '' AND below <> above),
-- A breadth-first walk: each row holds the superiors first reached at its distance.
walk (person, distance, reached, seen) AS (
    SELECT DISTINCT below, 0::BIGINT, [below], [below] FROM links
    UNION ALL
    SELECT person, distance + 1, list(DISTINCT above), list_concat(seen, list(DISTINCT above))
    FROM (SELECT *, unnest(reached) AS below FROM walk) JOIN links USING (below)
    WHERE NOT list_contains(seen, above)
    GROUP BY person, distance, seen
),
chains AS (SELECT person, unnest(reached) AS superior, distance FROM walk WHERE distance > 0)
SELECT
    up.person AS person_email,
    up.superior AS superior_email,
    up.distance,
    back.person IS NOT NULL AS in_loop
FROM chains AS up
LEFT JOIN chains AS back ON back.person = up.superior AND back.superior = up.person
