"""Jobs: each reads a folder of input tables and returns its result DataFrame.

Every job function takes ``(spark, tables_dir)``; the folder holds one Parquet file
per table (``corpus_lines.parquet``, ``request_log.parquet``, ...).
"""
