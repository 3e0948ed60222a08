WITH records AS (
    SELECT
        file_id, line_no,
        map_from_entries(list((name, cell))) AS text,
        map_from_entries(list((name, number))) AS number
    FROM csv_cells
    WHERE name IS NOT NULL AND is_leftmost
    GROUP BY ALL
    HAVING count_if(name IN ('manager_name', 'manager_email')) = 2
        AND bool_or(is_money OR is_margin)
)
SELECT
    file_id, line_no,
    text['category'] AS category, text['customer_name'] AS customer_name,
    text['bill_to'] AS bill_to, text['item_no'] AS item_no, text['item_desc'] AS item_desc,
    text['channel'] AS channel, number['gross_sales'] AS gross_sales,
    number['comm_margin'] AS comm_margin, number['last_comm_margin'] AS last_comm_margin,
    CASE
        WHEN regexp_full_match(text['last_trans_date'], '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
        THEN try_strptime(text['last_trans_date'], ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END AS last_trans_date,
    number['floor_margin'] AS floor_margin, number['target_margin'] AS target_margin,
    number['start_margin'] AS start_margin, number['opp_to_floor'] AS opp_to_floor,
    number['opp_to_target'] AS opp_to_target, text['item_visibility'] AS item_visibility,
    text['vendor_name'] AS vendor_name, text['cat1'] AS cat1,
    number['customer_margin'] AS customer_margin,
    text['rep_name'] AS rep_name, text['rep_email'] AS rep_email,
    text['manager_name'] AS manager_name, text['manager_email'] AS manager_email,
    text['rvp_name'] AS rvp_name, text['rvp_email'] AS rvp_email,
    text['vp_name'] AS vp_name, text['vp_email'] AS vp_email
FROM records
