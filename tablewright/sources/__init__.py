"""Readers and writers: tables, partitions, text logs, CSV, JSON and SQL tables."""
