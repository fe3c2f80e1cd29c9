"""Spark jobs for a film data lake and the text-to-SQL service that runs on it."""

__version__ = "0.1.0"
