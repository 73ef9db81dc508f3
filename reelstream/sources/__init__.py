"""Readers and writers: named tables, message topics, delimited files and listings."""
