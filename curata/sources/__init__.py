"""Readers and writers: the Parquet store, the catalog dump and the model tables."""
