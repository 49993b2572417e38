"""Spark SQL expression builders shared by the operators."""
