"""Structured Streaming jobs: the alert stream and the monitor stream."""
