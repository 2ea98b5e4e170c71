"""Reusable DataFrame transformations. Missing values must be null, never NaN."""
