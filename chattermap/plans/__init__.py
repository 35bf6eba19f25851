"""Utilities for truncating lineage, handling join skew and tolerating executor loss."""
