"""Path-based Parquet tables, the data lake layout and persisted ingestion state."""
