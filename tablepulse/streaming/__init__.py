"""Streaming health checks with state kept in the query checkpoint."""

from tablepulse.streaming.health import StreamingColumnProfile, StreamingMissingByDay, StreamingTableHealth
from tablepulse.streaming.medians import StreamingColumnMedians

__all__ = ["StreamingColumnMedians", "StreamingColumnProfile", "StreamingMissingByDay", "StreamingTableHealth"]
