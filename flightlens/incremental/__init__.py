"""Incremental maintenance of stored tables, applying changes instead of doing full rebuilds."""
