"""Sources for the input tables: Parquet, a till's database, a snapshot or a stream."""
