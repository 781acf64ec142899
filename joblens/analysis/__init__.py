"""Analyses of the audit tables: job calls, datasets, contexts and data quality."""
