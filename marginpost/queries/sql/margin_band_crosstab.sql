WITH banded AS (
    SELECT
        manager_email, cat1,
        CASE
            WHEN comm_milli + floor_milli + target_milli + start_milli IS NULL THEN 0
            WHEN comm_milli < floor_milli THEN 1
            WHEN comm_milli < target_milli THEN 2
            WHEN comm_milli < start_milli THEN 3
            ELSE 4
        END AS band
    FROM lines
    WHERE manager_email IS NOT NULL
)
SELECT
    manager_email, cat1,
    count(*) AS n_lines,
    count(*) FILTER (band = 0) AS unknown_band,
    count(*) FILTER (band = 1) AS below_floor,
    count(*) FILTER (band = 2) AS below_target,
    count(*) FILTER (band = 3) AS below_start,
    count(*) FILTER (band = 4) AS at_start_or_more
FROM banded
GROUP BY ALL
