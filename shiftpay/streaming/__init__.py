"""Structured Streaming jobs with exactly-once recovery, each storing results under one path."""
