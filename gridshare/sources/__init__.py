"""Readers: named Parquet tables, landed feed pages, JDBC and the REST API."""
