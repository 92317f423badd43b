"""Revenue, payer and conversion analytics."""
