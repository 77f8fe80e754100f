"""Structured Streaming jobs that update tables incrementally as reports arrive.

Reports can arrive years late and none may be dropped, so there are no watermarks. Per-flight state
is kept in partitioned tables rather than the state store, and each micro-batch reads and rewrites
only the affected partitions.
"""
