"""Table schemas, and readers and writers for Parquet snapshots, CSV files and databases."""
