"""Structured Streaming versions of the loads and reports.

Every micro-batch write is idempotent. Combined with checkpointing, this gives exactly-once semantics across restarts.
No watermark is used, because late-arriving rows must always be included.
"""
