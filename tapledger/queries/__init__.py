"""Expose each library result as a single ``query(spark, data_dir)`` call over a folder of input tables.

A query that wraps a job runs it against a scratch warehouse and returns the stored output.
The ``.sql`` file next to each query is its DuckDB equivalent, and the tests compare the two results.
"""
