SELECT
    file_id, column_no, header, if(is_leftmost, name, NULL) AS canonical_name, is_money, is_margin
FROM csv_headers
WHERE NOT is_empty_line
