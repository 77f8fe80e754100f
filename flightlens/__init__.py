"""Airline delay analytics on Spark: delay causes, propagation between legs and forecasting."""

__version__ = "0.1.0"
