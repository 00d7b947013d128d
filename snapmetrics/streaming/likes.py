"""Streaming jobs over the like log: clean ingestion, per-photo, per-hour and per-session counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmetrics.operators.likes import session_rows, sessions_from_buckets
from snapmetrics.streaming.core import (latest_counts, null_safe_join, running_count,
                                        start_append, start_update_log)

LIKE_KEY = ["user_id", "photo_id", "created_at"]


def ingest_likes(likes: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each distinct (user, photo, time) like event once to ``table``.

    Redelivered copies are dropped by streaming de-duplication (NULLs compare
    equal); rows are kept however late they arrive. The file sink commits
    each micro-batch exactly once, so a restart from ``checkpoint`` neither
    loses nor repeats rows.
    """
    return start_append(likes.dropDuplicates(LIKE_KEY), table, checkpoint,
                        "like_ingest_dedup", available_now)


def photo_like_counts(likes: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Running like rows and distinct likers per photo, written as update logs under ``table``."""
    rows = running_count(likes, ["photo_id"], "like_rows")
    likers = running_count(likes, ["photo_id"], "likers", distinct="user_id")
    return [start_update_log(rows, f"{table}/like_rows", f"{checkpoint}/like_rows",
                             "photo_like_rows", available_now),
            start_update_log(likers, f"{table}/likers", f"{checkpoint}/likers",
                             "photo_likers", available_now)]


def read_photo_like_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current (photo_id, like_rows, likers); a NULL photo id is one row."""
    rows = latest_counts(spark, f"{table}/like_rows", ["photo_id"], ["like_rows"])
    likers = latest_counts(spark, f"{table}/likers", ["photo_id"], ["likers"])
    joined = null_safe_join(rows, likers, ["photo_id"])
    return joined.select("photo_id", "like_rows",
                         F.coalesce("likers", F.lit(0).cast(T.LongType())).alias("likers"))


def hour_start(column: str = "created_at"):
    """The hour of a time as stored; unlike ``date_trunc``, a window ignores the session's time zone."""
    return F.window(column, "1 hour")["start"]


def hourly_like_windows(likes: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Running counts per one-hour event-time window: rows, distinct likers, distinct photos.

    No watermark: a row days late still updates its own window. State is
    one entry per window plus one per distinct (window, liker) and
    (window, photo).
    """
    timed = likes.where(F.col("created_at").isNotNull()) \
        .withColumn("window_start", hour_start())
    queries = []
    for alias, distinct in (("like_rows", None), ("likers", "user_id"), ("photos", "photo_id")):
        counts = running_count(timed, ["window_start"], alias, distinct=distinct)
        queries.append(start_update_log(counts, f"{table}/{alias}", f"{checkpoint}/{alias}",
                                        f"hourly_{alias}", available_now))
    return queries


def read_hourly_like_windows(spark: SparkSession, table: str) -> DataFrame:
    """Current (window_start, window_end, like_rows, likers, photos)."""
    out = latest_counts(spark, f"{table}/like_rows", ["window_start"], ["like_rows"])
    for alias in ("likers", "photos"):
        out = out.join(latest_counts(spark, f"{table}/{alias}", ["window_start"], [alias]),
                       "window_start", "left")
    zero = F.lit(0).cast(T.LongType())
    return out.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "like_rows", F.coalesce("likers", zero).alias("likers"),
                      F.coalesce("photos", zero).alias("photos"))


def like_session_buckets(likes: DataFrame, table: str, checkpoint: str, gap_minutes: int = 30,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Maintain the bucket summaries and photo pairs that like sessions are computed from.

    Summaries (first time, last time, rows per user and gap-wide bucket) are
    an update log whose values only move one way; distinct (user, bucket,
    photo) rows go to the exactly-once file sink. Neither depends on the
    order in which likes arrive.
    """
    rows = session_rows(likes, gap_minutes)
    summaries = rows.groupBy("user_id", "bucket").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("like_rows"))
    pairs = rows.select("user_id", "bucket", "photo_id").dropDuplicates()
    return [start_update_log(summaries, f"{table}/buckets", f"{checkpoint}/buckets",
                             "session_buckets", available_now),
            start_append(pairs, f"{table}/pairs", f"{checkpoint}/pairs", "session_pairs",
                         available_now)]


def read_like_sessions(spark: SparkSession, table: str, gap_minutes: int = 30) -> DataFrame:
    """Current sessions from the streamed bucket summaries and photo pairs."""
    summaries = spark.read.parquet(f"{table}/buckets").groupBy("user_id", "bucket").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.max("like_rows").alias("like_rows"))
    return sessions_from_buckets(summaries, spark.read.parquet(f"{table}/pairs"), gap_minutes)


LIKE_INGEST_DEDUP_SQL = "SELECT DISTINCT user_id, photo_id, created_at FROM likes"

STREAM_PHOTO_LIKE_COUNTS_SQL = """
SELECT photo_id, count(*) AS like_rows, count(DISTINCT user_id) AS likers FROM likes GROUP BY photo_id"""

STREAM_HOURLY_LIKE_WINDOWS_SQL = """
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS like_rows, count(DISTINCT user_id) AS likers, count(DISTINCT photo_id) AS photos
FROM likes WHERE created_at IS NOT NULL GROUP BY 1, 2"""
