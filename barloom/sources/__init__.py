"""Readers and writers for Parquet tables, CSV lists, folders of per-ticker files, reports and stored tables."""
