WITH cells AS (
    SELECT manager_email, category, name, max(length(cell)) AS longest
    FROM (
        SELECT manager_email, category, rep_name, shown.* EXCLUDE (row_id)
        FROM reported JOIN shown USING (row_id)
    ) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (manager_email, category))))
    WHERE category = 'Basement' OR name NOT LIKE 'opp%'
    GROUP BY ALL
),
headers AS (SELECT name, min(header) AS header FROM source_headers GROUP BY ALL)
SELECT
    manager_email, category,
    row_number() OVER (
        PARTITION BY manager_email, category
        ORDER BY list_position([
            'rep_name', 'customer_name', 'bill_to', 'item_no', 'item_desc', 'channel',
            'gross_sales', 'comm_margin', 'last_comm_margin', 'last_trans_date', 'floor_margin',
            'target_margin', 'start_margin', 'opp_to_floor', 'opp_to_target', 'item_visibility',
            'vendor_name', 'cat1', 'customer_margin'
        ], name)
    ) AS column_no,
    header,
    CASE
        WHEN name = 'item_desc' THEN least(greatest(longest, length(header)) + 12, 50)
        ELSE least(greatest(longest, length(header)) + 2, 30)
    END AS width,
    CASE
        WHEN header ILIKE '%margin%' THEN 'percent'
        WHEN header ILIKE '%sales%' OR header ILIKE '%opp%' THEN 'number'
        WHEN name = 'last_trans_date' THEN 'date'
        ELSE 'text'
    END AS format_class
FROM cells JOIN headers USING (name)
