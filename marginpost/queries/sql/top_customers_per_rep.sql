SELECT
    rep_email,
    row_number() OVER (PARTITION BY rep_email ORDER BY sum(to_floor) DESC, bill_to) AS rank_no,
    bill_to,
    sum(to_floor)::BIGINT AS opp_to_floor,
    count(*) AS n_lines,
    first(item_id ORDER BY to_floor DESC, row_id) AS top_item_id,
    sum(to_floor) / sum(sum(to_floor)) OVER (PARTITION BY rep_email) AS opp_share
FROM reported
WHERE category = 'Basement' AND rep_email IS NOT NULL AND bill_to IS NOT NULL
GROUP BY rep_email, bill_to
HAVING sum(to_floor) > 0
QUALIFY rank_no <= 5
