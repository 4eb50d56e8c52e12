"""Storage layer: versioned Parquet tables, append-only directories and databases."""
