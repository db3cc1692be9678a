"""End-to-end jobs.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  Jobs that also write tables (models,
quarantines, exports) do so under the session's shared work folder.  Where a
job's result can be stated in SQL, the module keeps that statement next to it
as a constant ending in ``_SQL``; the tests run it with DuckDB over the same
Parquet files and compare.
"""
