"""Readers and writers for input tables, landed documents, CSV, stored tables and databases."""
