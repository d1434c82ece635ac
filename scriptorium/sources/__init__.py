"""Readers and writers: Parquet tables, raw text files, XML files and text/JSON sinks."""
