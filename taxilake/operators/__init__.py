"""Generic operators: deduplication, lookup joins, table loads and data checks."""
