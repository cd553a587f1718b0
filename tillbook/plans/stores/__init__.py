"""Jobs that load and maintain stored tables. Each is safe to rerun after an interruption."""
