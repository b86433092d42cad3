"""Structured Streaming jobs that keep stored tables up to date.

State is kept in those tables rather than in Spark's state store. A change can arrive months late and still be the
latest for its key, so no watermark could safely evict that state.
"""
