"""Sources: catalog tables in Parquet and file trees on shared storage."""
