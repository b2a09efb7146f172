"""Structured Streaming jobs that keep the validation base and monitors up to date."""
