"""Readers for landed tables, reply bodies and delimited files, and the table catalog."""
