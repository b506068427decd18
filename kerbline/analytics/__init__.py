"""Analyses on top of the warehouse models."""
