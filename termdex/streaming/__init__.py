"""Structured Streaming jobs: keep an index current and answer searches as input lands."""
from termdex.streaming.trends import KeywordTrends

__all__ = [ "KeywordTrends"]
