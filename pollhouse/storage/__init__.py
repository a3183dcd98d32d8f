"""Storage for tables and intermediate results, as Parquet directories on any Hadoop-compatible file system."""
