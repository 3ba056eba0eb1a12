"""Storage for published Parquet tables and scratch space for intermediate results."""
