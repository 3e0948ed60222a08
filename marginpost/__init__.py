"""Spark jobs that generate monthly sales-pricing reports, workbooks and messages."""
