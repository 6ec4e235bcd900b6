"""Readers and writers: Parquet tables, CSV exports, the catalog, SQL scripts and JDBC."""
