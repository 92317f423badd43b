"""Report queries composed from the metrics. This package does not write any output."""
