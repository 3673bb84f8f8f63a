"""Spark warehouse and analytics for video-channel data.

Landed API response pages are judged per harvest, assembled into per-channel
documents, flattened into typed ``channels``, ``videos`` and ``comments``
tables, and reported on as DataFrames for every channel in one job.
"""

__all__ = ["session", "schemas"]
