"""Idempotent table sinks: retrying a failed write does not duplicate rows."""
