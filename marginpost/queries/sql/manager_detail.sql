SELECT
    recipient_email,
    category AS sheet_name,
    row_number() OVER (
        PARTITION BY recipient_email, category ORDER BY rep_name NULLS LAST, importance DESC, row_id
    ) AS row_no,
    row_id, rep_name,
    shown.* EXCLUDE (row_id)
FROM managers JOIN reported USING (manager_name) JOIN shown USING (row_id)
