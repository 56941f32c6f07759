"""Readers: Parquet, CSV, multi-line JSON documents, one run's delivery of a bronze table,
and JSON response bodies held in a column (typed parsing, BI result envelopes)."""
