"""Helpers for Spark query plans: lineage truncation and data skew handling."""
