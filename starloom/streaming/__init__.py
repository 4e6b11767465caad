"""Structured Streaming jobs that update warehouse tables as new data arrives."""

from starloom.streaming.customers import stream_customer_history
from starloom.streaming.facts import stream_fact_upsert
from starloom.streaming.landing import stream_land_files
from starloom.streaming.monitors import (
    stream_coverage_monitor,
    stream_new_members,
    stream_step_failures,
)
from starloom.streaming.revenue import stream_weekly_revenue

__all__ = [
    "stream_coverage_monitor",
    "stream_customer_history",
    "stream_fact_upsert",
    "stream_land_files",
    "stream_new_members",
    "stream_step_failures",
    "stream_weekly_revenue",
]
