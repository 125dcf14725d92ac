"""Schema definitions, readers and writers for CSV, Parquet and database tables."""
