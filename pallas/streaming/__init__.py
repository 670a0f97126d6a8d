"""Structured Streaming jobs and the restartable result tables they maintain."""
