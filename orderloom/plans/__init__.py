"""Lazy DataFrame plans for the warehouse models and business reports. This package does not write data."""
