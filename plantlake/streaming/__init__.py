"""Structured Streaming jobs that incrementally update tables from live feeds.

Badge readers can reconnect after days and corrections can arrive months late, so a watermark would drop valid rows.
Most jobs therefore keep their state in warehouse tables instead of Spark's state store. Each micro-batch
updates only the affected keys, and the result is independent of arrival order. The exception is
``stream_closed_sessions``, for consumers that need append-only output.
"""

from plantlake.streaming.badges import (
    stream_badge_sessions,
    stream_door_traffic,
    stream_path_segments,
)
from plantlake.streaming.closed_sessions import stream_closed_sessions
from plantlake.streaming.production import (
    stream_batch_progress,
    stream_delay_hold_match,
)
from plantlake.streaming.workers import stream_worker_history

__all__ = [
    "stream_badge_sessions",
    "stream_batch_progress",
    "stream_closed_sessions",
    "stream_delay_hold_match",
    "stream_door_traffic",
    "stream_path_segments",
    "stream_worker_history",
]
