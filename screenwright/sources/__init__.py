"""Readers and writers: parquet tables, landed text files, message topics."""
