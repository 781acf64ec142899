"""Column-level lineage within and across components."""
