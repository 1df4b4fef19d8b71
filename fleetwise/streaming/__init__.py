"""Structured Streaming jobs over the tracking and fuel-card feeds."""
