"""Writers: Parquet tables and snapshots, bronze CSV files, search documents, text totals."""
