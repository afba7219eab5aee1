"""Readers and writers for files, message brokers and SQL databases."""
