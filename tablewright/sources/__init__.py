"""Data sources and sinks: Parquet, CSV, local data and versioned outputs."""
