"""Readers and writers: files, archives, message topics, JDBC, and table sinks."""
