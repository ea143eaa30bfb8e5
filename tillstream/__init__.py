"""Batch and streaming PySpark jobs for invoices, message topics, text feeds and CSV uploads."""

__version__ = "0.1.0"
