"""Sources: input tables, typed CSV and drifting Parquet scans, monthly files."""
