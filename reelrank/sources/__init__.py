"""Readers and writers: table folders, delimited text, Parquet and saved models."""
