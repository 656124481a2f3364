"""Structured Streaming jobs that incrementally update tables from the source folders.

Payments and snapshots can arrive months late and must not be dropped, so no stream uses a
watermark. Each micro-batch is stored under its batch ID, so replay after a restart is idempotent.
A stream's tables and checkpoint share a folder under `output_dir` and must be kept together.
"""

from duebook.streaming.runner import CATCH_UP, Pace

__all__ = ["CATCH_UP", "Pace"]
