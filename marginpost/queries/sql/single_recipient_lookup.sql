SELECT
    recipient_type, row_id, category, rep_name, bill_to, item_id,
    sales AS gross_sales, to_floor AS opp_to_floor
FROM (
    SELECT 'manager' AS recipient_type, * FROM kept WHERE manager_name = 'Kolvenmarsh, Ondrel'
    UNION ALL SELECT 'sales_rep', * FROM kept WHERE rep_email = 'tessaro.brindlequay@example.com'
)
