"""DataFrame operators: tokens, two-level running totals, merges, watermark replay, windows, checks, user maps."""
