"""Structured Streaming jobs: snapshot ingest, scoring and live marts.

None keeps state or sets a watermark: every row is appended whenever it
arrives, and marts are recomputed from all history after each batch, so
late rows count like any other and old predictions are re-scored against
the current schedule.
"""
