"""Read-only audit reports on incoming messages and stored tables."""
