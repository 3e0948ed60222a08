WITH links (person_role, person_email, superior_email) AS (
    SELECT 'sales_rep', lower(rep_email), lower(manager_email) FROM pricing_lines
    UNION ALL SELECT 'manager', lower(manager_email), lower(rvp_email) FROM pricing_lines
    UNION ALL SELECT 'rvp', lower(rvp_email), lower(vp_email) FROM pricing_lines
)
SELECT
    person_role, person_email, superior_email,
    count(*) AS n_lines,
    row_number() OVER (person ORDER BY count(*) DESC, superior_email) = 1 AS is_main
FROM links
WHERE person_email IS NOT NULL AND superior_email IS NOT NULL
GROUP BY person_role, person_email, superior_email
WINDOW person AS (PARTITION BY person_role, person_email)
QUALIFY count(*) OVER person > 1
