"""Structured Streaming jobs that incrementally update tables from incoming Parquet files.

Each job reads ``<landing>/<table>/``, processes the available data and stops, so it can run on any
schedule. A stopped job resumes without losing or duplicating rows.

Most of these jobs must accept arbitrarily late data, so a watermark could never evict state. They
keep their state in the stored table instead, and each micro-batch updates only its own keys.
"""
