"""Sources: Parquet tables, CSV files and the raw scrape feed."""
