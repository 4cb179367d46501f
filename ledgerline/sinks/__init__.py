"""Sinks: file writers with round-trip-safe options, catalog tables and save modes."""

__all__ = [
]
