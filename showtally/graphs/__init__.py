"""Graph analytics on the account-device and sender-host networks."""
