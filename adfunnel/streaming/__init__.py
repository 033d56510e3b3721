"""Structured Streaming versions of the incremental funnel jobs."""
