"""Predefined pipelines over a directory of shop tables. Each plan is a function of `(spark, data_dir)`.

A plan either applies operators to the tables, or runs a job in a temporary workspace and returns its output.
Where the result can be expressed in SQL, a `*_SQL` constant next to the plan holds a DuckDB reference
query, written for clarity rather than scale. Tests compare each plan's output with its reference query.
"""
