"""Whole queries over a folder of tables, and the jobs that write results.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds one
parquet table per name (``user_lines.parquet``, ``messages.parquet``, ...).
"""
