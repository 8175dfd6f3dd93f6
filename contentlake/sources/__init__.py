"""Readers and writers: snapshot folders, JDBC, exported sheets and page files."""

from contentlake.sources.tables import read_jdbc_tables, read_table, read_tables

__all__ = ["read_table", "read_tables", "read_jdbc_tables"]
