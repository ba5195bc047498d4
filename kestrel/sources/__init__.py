"""Readers and writers: files, catalog tables, JDBC and day-partitioned reports."""
