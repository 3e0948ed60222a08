WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY seen) - 1 AS pair_index, count(*) OVER () AS n
    FROM manager_pairs
)
SELECT slice_label, manager_email, manager_name, pair_index
FROM (
    SELECT '0:10' AS slice_label, * FROM listed WHERE pair_index < 10
    UNION ALL SELECT '10:', * FROM listed WHERE pair_index >= 10
    UNION ALL SELECT '-5:', * FROM listed WHERE pair_index >= n - 5
    UNION ALL SELECT '3:-3', * FROM listed WHERE pair_index >= 3 AND pair_index < n - 3
)
QUALIFY pair_index = max(pair_index) OVER (PARTITION BY slice_label, manager_email)
