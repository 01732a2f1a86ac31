"""Spark jobs for insurance claims and the claims platform's operational data."""

__version__ = "0.1.0"
