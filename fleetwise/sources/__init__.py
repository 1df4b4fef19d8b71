"""Declared schemas, table loading and stored tables."""
