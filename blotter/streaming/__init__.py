"""Structured Streaming jobs that recover from restarts and never drop late data."""

from blotter.streaming.counts import stream_count_marts, stream_district_windows
from blotter.streaming.episodes import stream_block_episodes
from blotter.streaming.followups import stream_arrest_followups
from blotter.streaming.ingest import stream_landing_ingest, stream_update_log
from blotter.streaming.upserts import stream_current_incidents

__all__ = [
    "stream_arrest_followups",
    "stream_block_episodes",
    "stream_count_marts",
    "stream_current_incidents",
    "stream_district_windows",
    "stream_landing_ingest",
    "stream_update_log",
]
