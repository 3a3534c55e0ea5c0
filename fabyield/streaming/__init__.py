"""Structured Streaming variants of the cleaning job and the daily yield table."""
