"""Structured Streaming jobs for the crash feed and incoming files."""
