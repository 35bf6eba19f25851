"""Spark analytics for social media posts and their mention graph."""

__version__ = "0.1.0"
