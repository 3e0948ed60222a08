SELECT
    file_id, line_no, column_no, header, cell AS raw_text,
    CASE
        WHEN is_money THEN round_even(coalesce(number, 0), 0)
        WHEN is_margin THEN round_even(coalesce(number, 0) * 1000, 0) / 1000
    END AS number_value
FROM csv_cells
WHERE name IS NULL
