"""Structured Streaming jobs that keep audit tables up to date between batch runs."""
