"""Structured Streaming jobs that keep the counts and decoded tables current."""
