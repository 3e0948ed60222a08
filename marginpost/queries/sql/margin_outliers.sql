WITH centred AS (
    SELECT
        row_id, item_id,
        comm_milli AS margin_milli,
        median(comm_milli::DOUBLE) OVER (PARTITION BY item_id) AS median_milli
    FROM lines
    WHERE item_id IS NOT NULL AND comm_milli IS NOT NULL
)
SELECT
    *,
    median(abs(margin_milli - median_milli)) OVER (PARTITION BY item_id) AS mad_milli,
    count(*) OVER (PARTITION BY item_id) AS n_lines
FROM centred
QUALIFY n_lines >= 10 AND mad_milli > 0 AND abs(margin_milli - median_milli) > 5 * mad_milli
