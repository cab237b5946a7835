"""Incremental versions of several jobs on Structured Streaming.

Sources are folders of Parquet files that keep receiving new files (a file-name pattern picks the
table). Stateful aggregations keep their state in the query's checkpoint; every micro-batch's
changed rows are written to ``<output>/epoch=<id>`` with overwrite, so a batch replayed after a
restart rewrites the same folder and no row is applied twice. Readers collapse that changelog to
the latest row of each key.
"""
