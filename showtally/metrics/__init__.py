"""Report metrics, each computed as a time series with one row per day."""
