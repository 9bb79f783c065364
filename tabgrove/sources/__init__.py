"""Readers and writers for CSV, Parquet, keyed tables and the cluster's shared scratch folder."""
