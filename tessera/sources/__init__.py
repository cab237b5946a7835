"""Readers and writers: Parquet tables and the delimited text layouts of the jobs."""
