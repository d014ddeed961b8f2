"""Predefined queries over a directory of exported tables.

Every query is a function of ``(spark, sf_dir)``, where ``sf_dir`` is the source directory with one
``<table>.parquet`` per table in ``schemas.TABLES``. Queries that run a job use a new lake in the
session's checkpoint directory and return the job's output; the source directory is never modified.

Where a result can be expressed in SQL, a ``..._SQL`` constant next to the query gives the DuckDB
equivalent. The tests validate each query against this reference SQL.
"""
