SELECT *
FROM pricing_lines
WHERE manager_email IS NOT NULL
    AND category IS DISTINCT FROM 'Others'
    AND lower(rvp_name) = 'varnoquell, ilsabet'
