"""Structured Streaming jobs: running counts per token, per-batch totals, watermarked windows, archives."""
