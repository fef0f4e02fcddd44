"""Structured Streaming jobs that keep profiles and scores current as rows arrive."""
