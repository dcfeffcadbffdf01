"""Readers and writers: Parquet tables, CSV folders, workbooks, report files."""
