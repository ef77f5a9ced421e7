"""General-purpose DataFrame operators that keep results exact and partitions balanced under data skew."""
