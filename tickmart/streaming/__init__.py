"""Structured Streaming jobs.

Each stream reads files as they land (bronze CSV files, raw text files or
Parquet trade batches), keeps its progress in a checkpoint under the shared
folder, and can be stopped and restarted at any point without losing or
repeating input.
"""
