"""Utilities for computing exact results on data with heavily skewed keys."""
