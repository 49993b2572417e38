"""Structured Streaming jobs that incrementally update grids, alerts and centers."""
