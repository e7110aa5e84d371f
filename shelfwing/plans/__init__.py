"""End-to-end batch jobs, composed of sources and operators.

Functions that take ``(spark, data_dir)`` run a job on a directory of Parquet tables (see
``shelfwing.sources.tables``), write any output to the scratch directory and return the result.
The ``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
