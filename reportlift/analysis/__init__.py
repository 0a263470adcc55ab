"""Read-only analyses of the stored reports and their A/B tests."""
