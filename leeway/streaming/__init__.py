"""Structured Streaming jobs. Results are unaffected by restarts or micro-batch boundaries."""
