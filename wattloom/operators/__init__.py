"""Reusable DataFrame operators for decoding, time series, skew-safe joins and searches."""
