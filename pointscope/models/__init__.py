"""Learned anomaly scoring models that complement the distance-based outlier rule."""
