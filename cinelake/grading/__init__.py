"""Grading of model-generated SQL against a gold suite, and reporting on past run logs."""
