"""User activity, onboarding and retention analytics."""
