"""Readers and writers for tables, CSV files, event streams, the data lake, logs, profiles and models."""
