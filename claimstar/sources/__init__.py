"""File I/O: Parquet feeds, CSV ingestion and exports."""
