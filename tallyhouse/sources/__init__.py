"""Data sources and sinks: Parquet directories, CSV files, versioned tables and the catalog."""
