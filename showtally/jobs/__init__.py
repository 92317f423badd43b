"""Batch jobs that read the sources and keep a stored table up to date."""
