"""Reading and writing tables: Parquet, CSV files, CSV text lines, published versions."""
