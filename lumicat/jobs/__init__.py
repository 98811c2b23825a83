"""Jobs: indexing scans into the catalog and reorganizing a library, each
publishing its tables as one complete snapshot."""
