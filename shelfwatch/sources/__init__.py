"""Readers and writers: input tables, the versioned store, text files and JDBC."""
