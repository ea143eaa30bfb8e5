"""Sinks for files, message topics and incrementally updated tables."""
