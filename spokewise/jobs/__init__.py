"""Runnable jobs: each takes ``(spark, data_dir)``, reads the Parquet tables
in ``data_dir`` and returns its result as a DataFrame.  Jobs that write keep
their tables in a fresh folder under the session's shared checkpoint folder.
"""
