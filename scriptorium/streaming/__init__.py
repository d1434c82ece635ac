"""Structured Streaming jobs: phrase index, payload statistics, hourly windows, case index.

Each job reads Parquet files as they land in a folder, keeps its state in a checkpoint
folder (offsets, Spark state store) and writes every micro-batch to versioned output, so a
restart neither loses nor repeats input.
"""
