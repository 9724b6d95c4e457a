"""Readers and writers: text lines, file formats, catalog tables, databases and keyed tables."""
