WITH exposures AS (
    SELECT
        *,
        CASE
            WHEN category = 'Attic' AND sales > 0 AND comm_milli > target_milli
                AND abs(comm_margin_number) <= 1 AND abs(target_margin_number) <= 1
            THEN sales * (comm_milli - target_milli)
            ELSE 0
        END AS exposure_milli
    FROM reported
)
SELECT
    bill_to,
    count(*) FILTER (category = 'Attic') AS attic_lines,
    count(*) FILTER (category = 'Basement') AS basement_lines,
    sum(exposure_milli) / 1000 AS attic_exposure,
    sum(if(category = 'Basement', to_floor, 0))::BIGINT AS basement_opp,
    1000 * basement_opp::HUGEINT >= sum(exposure_milli) AS covered
FROM exposures
WHERE bill_to IS NOT NULL
GROUP BY bill_to
HAVING attic_lines > 0
