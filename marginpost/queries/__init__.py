"""Predefined queries over a folder of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Additional parameters default to values
for the sample company. Queries that write output take an ``output_dir``, which defaults to a
scratch folder kept for the lifetime of the application. The ``sql`` folder contains independent
DuckDB reference implementations for most of the queries.
"""
