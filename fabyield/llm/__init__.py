"""Training-data preparation over text tables: deduplication, screening, scoring and encoding."""
