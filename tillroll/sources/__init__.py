"""Reading ledgers and managing Parquet tables in the session catalog."""
