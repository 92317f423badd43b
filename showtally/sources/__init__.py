"""Readers for the access log and the operational tables."""
