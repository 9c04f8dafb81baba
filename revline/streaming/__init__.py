"""Structured Streaming jobs."""

from revline.streaming.usage_stream import read_usage_rollup, run_usage_rollup, start_usage_rollup

__all__ = ["read_usage_rollup", "run_usage_rollup", "start_usage_rollup"]
