"""Runnable jobs. Each takes a SparkSession and the folder holding the raw input tables
as Parquet (``listen_log``, ``song_records``, ``log_lines``, ``song_files``,
``prior_users``, ``load_ledger``) and returns its result as a DataFrame."""
