SELECT *, NULL::BIGINT AS last_change_id
FROM pricing_lines
WHERE row_id NOT IN (SELECT row_id FROM deciding_changes)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, changed_at, op), change_id
FROM line_updates
WHERE op = 'upsert' AND change_id IN (SELECT change_id FROM deciding_changes)
