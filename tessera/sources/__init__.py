"""Readers for the delimited-text, JSON, JDBC and Parquet inputs of the jobs."""
