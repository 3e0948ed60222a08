SELECT * FROM pricing_lines WHERE rep_email IS NOT NULL AND manager_email IS NOT NULL
