SELECT
    rep_email AS recipient_email,
    row_number() OVER (PARTITION BY rep_email, category ORDER BY importance DESC, row_id) AS row_no,
    row_id, category,
    shown.* EXCLUDE (row_id)
FROM served_reps JOIN reported USING (rep_email) JOIN shown USING (row_id)
