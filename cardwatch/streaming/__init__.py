"""Structured Streaming jobs: the bronze, silver and gold layers as incremental queries."""

from cardwatch.streaming.pipeline import Lakehouse, RunReport, StreamingPipeline

__all__ = ["Lakehouse", "RunReport", "StreamingPipeline"]
