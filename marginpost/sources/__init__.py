"""Readers for extracts stored as tables, XLSX workbooks or CSV exports."""
