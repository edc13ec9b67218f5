"""Where the tables come from: Parquet folders, a live database, the catalog or a broker."""
