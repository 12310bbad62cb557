"""Readers and writers: declared-schema table scans, JDBC, CSV exchange."""
