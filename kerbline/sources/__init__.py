"""Readers for raw sources and writers for stored tables."""
