"""Table writers: append-only, optionally partitioned, optionally skipped when empty."""
