"""Structured Streaming versions of the like, follow, engagement and interaction jobs."""

from snapmetrics.streaming.engagement import (STREAM_CREATOR_ENGAGEMENT_SQL,
                                              STREAM_INTERACTION_DEDUP_SQL)
from snapmetrics.streaming.likes import (LIKE_INGEST_DEDUP_SQL, STREAM_HOURLY_LIKE_WINDOWS_SQL,
                                         STREAM_PHOTO_LIKE_COUNTS_SQL)

__all__ = ["LIKE_INGEST_DEDUP_SQL", "STREAM_CREATOR_ENGAGEMENT_SQL",
           "STREAM_HOURLY_LIKE_WINDOWS_SQL", "STREAM_INTERACTION_DEDUP_SQL",
           "STREAM_PHOTO_LIKE_COUNTS_SQL"]
