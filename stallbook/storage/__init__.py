"""Storage for job outputs: scratch tables, published tables and plain files."""
