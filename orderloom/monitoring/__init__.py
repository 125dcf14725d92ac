"""Drift detection between baseline (``ref``) and current (``cur``) data, and champion classifier monitoring."""
