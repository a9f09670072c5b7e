"""Spark jobs that transform polled bike-share station feeds into validated analytics tables."""

__version__ = "0.1.0"
