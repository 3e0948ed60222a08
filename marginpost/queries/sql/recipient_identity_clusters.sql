WITH RECURSIVE
spellings (email, name) AS (
    SELECT lower(trim(rep_email, ' ')), lower(trim(rep_name, ' ')) FROM pricing_lines
    UNION SELECT lower(trim(manager_email, ' ')), lower(trim(manager_name, ' ')) FROM pricing_lines
),
links AS (SELECT * FROM spellings WHERE email <> '' AND name <> ''),
connected (email, other) AS (
    SELECT DISTINCT email, email FROM links
    UNION
    SELECT connected.email, far.email
    FROM connected
    JOIN links AS near ON near.email = other
    JOIN links AS far ON far.name = near.name
)
SELECT
    connected.email,
    min(other) AS cluster_email,
    count(DISTINCT other) AS n_addresses,
    count(DISTINCT name) AS n_names
FROM connected JOIN links ON links.email = other
GROUP BY ALL
