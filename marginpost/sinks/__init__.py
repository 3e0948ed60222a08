"""Writers for tables, workbooks, MIME messages and files."""
