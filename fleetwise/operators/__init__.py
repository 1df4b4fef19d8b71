"""Reusable table operations on the raw feeds."""
