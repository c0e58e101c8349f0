"""Structured Streaming jobs that keep written tables current as deliveries arrive."""
