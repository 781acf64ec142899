"""Flatten parsed job files into audit tables and maintain those tables."""
