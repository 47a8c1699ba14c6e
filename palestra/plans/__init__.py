"""Ready-to-run jobs: ``job(spark, root) -> DataFrame`` over the gym tables stored under ``root``.

Parameters that a job needs (dates, ids, limits) are keyword arguments with
sensible defaults.  Where a job's result can be stated in plain SQL, the
module holds that statement as a constant named for what it computes; the
test suite runs it with DuckDB over the same Parquet files and compares.
"""
