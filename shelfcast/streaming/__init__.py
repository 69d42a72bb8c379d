"""Structured Streaming jobs: running weekly sums, pair totals, late-line
monitoring, the running baseline and repeat-free ingestion."""
