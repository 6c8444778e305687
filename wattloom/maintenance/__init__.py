"""Table maintenance jobs. Each is idempotent and safe to rerun after a crash."""
