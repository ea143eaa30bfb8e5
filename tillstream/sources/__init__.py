"""Readers for stored tables, files and message topics."""
