"""General-purpose Spark utilities for DataFrames, scratch storage, file systems and data skew."""
