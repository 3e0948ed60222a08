SELECT
    rep_email AS recipient_email,
    recipient_name AS rep_name,
    rep_email AS to_email,
    recipient_name || ': Pricing Report Mar, 2025' AS subject,
    regexp_replace(recipient_name, '[/\\:*?"<>|]', '_', 'g') || '_Report.xlsx' AS attachment_name,
    count(*) FILTER (category = 'Basement') AS basement_lines,
    count(*) FILTER (category = 'Attic') AS attic_lines,
    sum(if(category = 'Basement', to_floor, 0))::BIGINT AS basement_opp,
    sum(if(category = 'Attic', sales, 0))::BIGINT AS attic_sales
FROM served_reps LEFT JOIN reported USING (rep_email)
GROUP BY rep_email, recipient_name
