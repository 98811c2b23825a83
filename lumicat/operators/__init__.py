"""DataFrame-to-DataFrame operators over listings, the catalog and the store."""
