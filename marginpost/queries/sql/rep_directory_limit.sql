WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY seen) - 1 AS pair_index, count(*) OVER () AS n
    FROM rep_pairs
)
SELECT pair_limit::BIGINT AS pair_limit, pair_index, rep_email, rep_name
FROM (
    SELECT 25 AS pair_limit, * FROM listed WHERE pair_index < 25
    UNION ALL SELECT 0, * FROM listed
    UNION ALL SELECT -25, * FROM listed WHERE pair_index < n - 25
)
QUALIFY pair_index = max(pair_index) OVER (PARTITION BY pair_limit, rep_email)
