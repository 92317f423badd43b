"""Host airtime and show revenue analytics."""
