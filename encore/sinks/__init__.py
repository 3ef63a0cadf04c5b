"""Writers: the raw JSON Lines zone, versioned Parquet tables and documents."""
