"""Structured Streaming jobs that keep reports, totals and alerts up to date."""
