"""Readers and writers: Parquet tables, JSON records, CSV, warehouse TSV, page files and JDBC."""
