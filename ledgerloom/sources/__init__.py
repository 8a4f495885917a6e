"""Readers and writers: input tables, file archives, databases and the warehouse."""
