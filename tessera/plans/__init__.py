"""Analytic jobs. Each job has a DataFrame function and a ``*_job(spark, tables_dir, ...)`` entry
that reads the Parquet tables in ``tables_dir`` and returns the result DataFrame."""
