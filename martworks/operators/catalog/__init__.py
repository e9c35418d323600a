"""The data catalog: crawls, imported model documentation, search and ingestion monitoring."""
