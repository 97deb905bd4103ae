"""Batch and streaming Spark jobs for scoring, ranking and routing competition data."""

__version__ = "0.1.0"
