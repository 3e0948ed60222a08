SELECT
    bill_to,
    row_number() OVER ranking AS rank_no,
    sum(to_floor)::BIGINT AS opp_to_floor,
    (sum(sum(to_floor)) OVER ranking)::BIGINT AS running_opp,
    sum(sum(to_floor)) OVER ranking / sum(sum(to_floor)) OVER () AS running_share
FROM reported
WHERE category = 'Basement' AND bill_to IS NOT NULL
GROUP BY bill_to
HAVING sum(to_floor) > 0
WINDOW ranking AS (ORDER BY sum(to_floor) DESC, bill_to)
