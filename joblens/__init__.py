"""Audit ETL job definitions and trace their column lineage with Spark."""

__version__ = "0.1.0"
