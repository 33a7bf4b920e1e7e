"""Readers and writers: typed table scans, workbooks, JDBC and snapshot sinks."""
