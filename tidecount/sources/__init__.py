"""Sources: Parquet tables, text files with line positions, bucketed archives, socket read framing."""
