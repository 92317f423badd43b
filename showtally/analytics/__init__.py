"""Exact analytics queries that break down the metrics in the daily report."""
