"""Readers and writers for exported files, audit tables, CSV and databases."""
