"""End-to-end batch jobs that are safe to interrupt and rerun."""
