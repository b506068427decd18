"""The model dependency graph, and the jobs that build and load the models."""
