"""Readers and writers for price file directories, stored tables, SQL databases and snapshots."""
