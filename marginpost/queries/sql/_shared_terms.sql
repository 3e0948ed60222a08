-- Terms that the statements in this folder share. Each statement is appended to this text.
WITH
sheet_rows AS NOT MATERIALIZED (
    SELECT 'current' AS source, * FROM pricing_lines
    UNION ALL BY NAME SELECT 'past' AS source, * FROM monthly_extracts
    UNION ALL BY NAME SELECT 'change' AS source, * FROM line_updates
),
-- Adds <measure>_number: the measure's plain number, or null.
parsed_rows AS NOT MATERIALIZED (
    SELECT
        *,
        regexp_replace(trim(item_no, ' '), '^0*(\d+)(\.\d*)?$', '\1') AS item_id,
        CASE
            WHEN regexp_full_match(
                COLUMNS('^(gross_sales|opp_to_.*|.*_margin)$'),
                '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'
            ) AND abs(TRY_CAST(COLUMNS('^(gross_sales|opp_to_.*|.*_margin)$') AS DOUBLE)) < 1e15
            THEN TRY_CAST(COLUMNS('^(gross_sales|opp_to_.*|.*_margin)$') AS DOUBLE)
        END AS '\1_number'
    FROM sheet_rows
),
-- Adds whole dollars, and <margin>_milli: the margin in whole thousandths, or null.
typed_rows AS NOT MATERIALIZED (
    SELECT
        *,
        round_even(coalesce(gross_sales_number, 0), 0)::BIGINT AS sales,
        round_even(coalesce(opp_to_floor_number, 0), 0)::BIGINT AS to_floor,
        round_even(coalesce(opp_to_target_number, 0), 0)::BIGINT AS to_target,
        round_even(COLUMNS('^(.*)_margin_number$') * 1000, 0)::BIGINT AS '\1_milli',
        if(category = 'Attic', sales, to_floor) AS importance
    FROM parsed_rows
),
lines AS (SELECT * FROM typed_rows WHERE source = 'current'),
kept AS (
    SELECT * FROM lines WHERE manager_email IS NOT NULL AND category IS DISTINCT FROM 'Others'
),
reported AS (SELECT * FROM kept WHERE category IN ('Basement', 'Attic')),
-- The reported lines as a reader sees them.
shown AS (
    SELECT
        row_id, customer_name, bill_to, item_id AS item_no, item_desc, channel,
        format('{:,}', sales) AS gross_sales,
        comm_text AS comm_margin,
        last_comm_text AS last_comm_margin,
        strftime(last_trans_date, '%m/%d/%Y') AS last_trans_date,
        floor_text AS floor_margin,
        target_text AS target_margin,
        start_text AS start_margin,
        if(category = 'Basement', format('{:,}', to_floor), NULL) AS opp_to_floor,
        if(category = 'Basement', format('{:,}', to_target), NULL) AS opp_to_target,
        item_visibility, vendor_name, cat1,
        customer_text AS customer_margin
    FROM (
        SELECT
            *,
            printf(
                '%.1f%%',
                round_even(coalesce(COLUMNS('^(.*)_margin_number$'), 0) * 1000, 0) / 1000 * 100
            ) AS '\1_text'
        FROM reported
    )
),
manager_pairs AS (
    SELECT manager_email, manager_name, min(row_id) AS seen FROM kept GROUP BY ALL
),
managers AS (
    SELECT manager_email AS recipient_email, manager_name
    FROM manager_pairs
    QUALIFY seen = max(seen) OVER (PARTITION BY manager_email)
),
excluded AS (
    SELECT list_name, lower(entry_text) AS entry
    FROM recipient_exclusions
    WHERE entry_text IS NOT NULL
),
served_managers AS (
    SELECT *
    FROM managers
    WHERE manager_name <> ''
        AND lower(manager_name) NOT IN (SELECT entry FROM excluded WHERE list_name = 'name')
        AND lower(recipient_email) NOT IN (SELECT entry FROM excluded WHERE list_name = 'email')
),
rep_pairs AS (SELECT rep_email, rep_name, min(row_id) AS seen FROM kept GROUP BY ALL),
served_reps AS (
    SELECT rep_email, rep_name AS recipient_name
    FROM rep_pairs
    WHERE rep_email IS NOT NULL
    QUALIFY seen = max(seen) OVER (PARTITION BY rep_email) AND rep_name <> ''
),
deciding_changes AS (
    SELECT *
    FROM typed_rows
    WHERE source = 'change' AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected AS (
    SELECT * FROM lines WHERE row_id NOT IN (SELECT row_id FROM deciding_changes)
    UNION ALL SELECT * FROM deciding_changes WHERE op = 'upsert'
),
past AS (
    SELECT * REPLACE (date_trunc('month', report_month)::DATE AS report_month)
    FROM typed_rows
    WHERE source = 'past'
),
monthly_pairs AS (
    SELECT *
    FROM past
    WHERE bill_to IS NOT NULL AND item_id IS NOT NULL
    QUALIFY extract_row_id = max(extract_row_id) OVER (PARTITION BY report_month, bill_to, item_id)
),
invoiced AS (
    SELECT DISTINCT
        *,
        regexp_replace(trim(item_no, ' '), '^0*(\d+)(\.\d*)?$', '\1') AS item_id,
        make_timestamp(epoch_us(invoiced_at)) AS invoiced_utc,
        make_timestamp(epoch_us(posted_at)) AS posted_utc
    FROM invoice_lines
),
logged AS (
    SELECT DISTINCT
        * REPLACE (
            date_trunc('month', report_month)::DATE AS report_month,
            lower(recipient_email) AS recipient_email
        )
    FROM send_log
),
source_headers (name, header) AS (
    VALUES
        ('category', 'Category'), ('customer_name', 'Customer Name'), ('bill_to', 'Bill_to #'),
        ('item_no', 'Item #'), ('item_desc', 'Item Desc'), ('channel', 'Channel'),
        ('gross_sales', '$ Gross Sales (TTM)'), ('gross_sales', 'Gross Sales (TTM)'),
        ('comm_margin', 'Comm. Margin (TTM)'), ('last_comm_margin', 'Last Comm. Margin'),
        ('last_trans_date', 'Last Trans. Date'), ('floor_margin', 'Floor Margin'),
        ('target_margin', 'Target Margin'), ('start_margin', 'Start Margin'),
        ('opp_to_floor', '$ Opp to Floor'), ('opp_to_floor', 'Opp to Floor'),
        ('opp_to_target', '$ Opp to Target'), ('opp_to_target', 'Opp to Target'),
        ('item_visibility', 'Item Visibility'), ('vendor_name', 'Vendor Name'), ('cat1', 'Cat1'),
        ('customer_margin', 'Customer Margin'),
        ('rep_name', 'Sales Rep Name'), ('rep_email', 'Sales Rep Email'),
        ('manager_name', 'Manager Name'), ('manager_email', 'Manager Email'),
        ('rvp_name', 'RVP Name'), ('rvp_email', 'RVP Email'),
        ('vp_name', 'VP Name'), ('vp_email', 'VP Email')
),
-- One row per field of each well-formed CSV line.
csv_fields AS (
    SELECT
        file_id, line_no, text = '' AS is_empty_line, len(fields) AS n_fields, column_no,
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS value
    FROM (
        SELECT
            *,
            if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text,
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
        FROM csv_lines
    ), unnest(fields) WITH ORDINALITY AS entry (field, column_no)
    WHERE regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
),
csv_headers AS (
    SELECT
        file_id, is_empty_line, n_fields, column_no, value AS header, name,
        column_no = min(column_no) OVER (PARTITION BY file_id, name) AS is_leftmost,
        value ILIKE '%margin%' AS is_margin,
        value ILIKE '%opp%'
            OR (value ILIKE '%sales%' AND value NOT ILIKE '%rep%' AND NOT is_margin) AS is_money
    FROM csv_fields LEFT JOIN source_headers ON value = header
    WHERE line_no = 1
),
csv_cells AS (
    SELECT
        csv_headers.*,
        line_no,
        CASE
            WHEN value NOT IN (
                '', 'N/A', 'n/a', 'NA', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN value
        END AS cell,
        CASE
            WHEN regexp_full_match(value, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                AND abs(TRY_CAST(value AS DOUBLE)) < 1e15
            THEN TRY_CAST(value AS DOUBLE)
        END AS number
    FROM csv_fields JOIN csv_headers USING (file_id, n_fields, column_no)
    WHERE line_no > 1 AND NOT csv_fields.is_empty_line
)
