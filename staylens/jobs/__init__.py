"""Runnable jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<table>.parquet``.
Jobs that store tables write them to the session's table store (see
``staylens.sources.store``) and return the stored result.

Where a job's result can be stated in SQL, the module defines a reference
query as a ``*_SQL`` constant beside the job, written for DuckDB over the
raw tables registered as views under their own names. The tests compare
each job with its reference query.
"""
