WITH qualifying AS (
    SELECT row_id, bill_to, item_id, channel, sales, comm_milli
    FROM lines
    WHERE bill_to IS NOT NULL AND item_id IS NOT NULL AND channel IS NOT NULL
        AND sales > 0 AND abs(comm_margin_number) <= 1
)
SELECT
    line.row_id, line.item_id,
    line.comm_milli AS margin_milli,
    count(DISTINCT peer.bill_to) AS peer_customers,
    sum(peer.sales * peer.comm_milli) / sum(peer.sales) AS peer_milli,
    CASE sign(sum(peer.sales * (line.comm_milli - peer.comm_milli)))
        WHEN 1 THEN 'above' WHEN -1 THEN 'below' WHEN 0 THEN 'level'
    END AS side
FROM qualifying AS line
LEFT JOIN qualifying AS peer
    ON peer.item_id = line.item_id AND peer.channel = line.channel AND peer.bill_to <> line.bill_to
GROUP BY line.row_id, line.item_id, line.comm_milli
