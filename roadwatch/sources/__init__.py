"""Readers and writers: Parquet tables, folders of collector text files, CSV output."""
