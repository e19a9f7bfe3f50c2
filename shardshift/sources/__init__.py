"""Readers and writers: fleet exports, catalog tables, script files, COPY text and JDBC."""
