SELECT
    recipient_email, category,
    sum(sales)::BIGINT AS detail_sales,
    sum(if(rep_name IS NULL, 0, sales))::BIGINT AS summary_sales,
    format('{:,}', summary_sales) AS summary_text,
    count(*) FILTER (rep_name IS NULL) AS unnamed_lines,
    sum(if(rep_name IS NULL, sales, 0))::BIGINT AS difference
FROM managers JOIN reported USING (manager_name)
GROUP BY recipient_email, category
