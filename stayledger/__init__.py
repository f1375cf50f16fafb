"""Spark jobs for reporting, auditing and validated writes on a short-term rental database."""

__version__ = "0.1.0"
