"""Tests for the flightlens library."""
