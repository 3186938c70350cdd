"""Readers and writers: input tables with declared schemas, reports, review
extracts, a JDBC reader and the shared working folder."""
