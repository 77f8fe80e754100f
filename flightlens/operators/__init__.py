"""Reusable DataFrame transformations.

Operators expect input as produced by ``flightlens.sources``: declared column types, unique flight
ids, and null rather than NaN for missing numeric values. String comparisons are always exact.
"""
