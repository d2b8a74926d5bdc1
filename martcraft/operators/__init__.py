"""Staging, marts, reports, analyses and data checks as DataFrame functions."""
