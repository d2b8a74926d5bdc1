"""Structured Streaming jobs that keep marts and reports current as raw rows arrive."""
