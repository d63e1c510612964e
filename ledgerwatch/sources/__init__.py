"""Readers and writers for source files, result tables, the warehouse and SQL databases."""
