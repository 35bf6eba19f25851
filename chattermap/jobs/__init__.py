"""Batch jobs that create and maintain persistent tables."""
