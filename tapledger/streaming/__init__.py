"""Structured Streaming jobs that keep metrics up to date between the monthly batch runs."""
