"""Named queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

Queries that publish tables also accept `store_dir`; if it is omitted, they publish to a temporary directory.
"""
