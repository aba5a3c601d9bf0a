"""Structured Streaming jobs: the live movement counts, their sinks and the
live quality, occupancy and subscriber streams."""
