"""The like log: consolidation, validation and sessions.

The log arrives with redelivered copies, repeated (user, photo) pairs at
other times, NULLs and late rows. These operators turn it into tables a
downstream job can trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def like_state(likes: DataFrame) -> DataFrame:
    """One row per (user, photo) pair: first and last like time and the number of like rows."""
    return (likes.where(F.col("user_id").isNotNull() & F.col("photo_id").isNotNull())
            .groupBy("user_id", "photo_id")
            .agg(F.min("created_at").alias("first_liked_at"),
                 F.max("created_at").alias("last_liked_at"),
                 F.count(F.lit(1)).alias("like_rows")))


def classify_likes(likes: DataFrame, users: DataFrame, photos: DataFrame) -> DataFrame:
    """Every like row plus ``reason``: null_value, unknown_user, unknown_photo or NULL (valid).

    The first applicable reason wins. Parent ids are de-duplicated and
    flagged, then left-joined; the skewed photo side is split at run time by
    adaptive skew-join handling.
    """
    known_users = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")) \
        .distinct().withColumn("_user_known", F.lit(True))
    known_photos = photos.where(F.col("id").isNotNull()).select(F.col("id").alias("photo_id")) \
        .distinct().withColumn("_photo_known", F.lit(True))
    marked = likes.join(known_users, "user_id", "left").join(known_photos, "photo_id", "left")
    reason = (F.when(F.col("user_id").isNull() | F.col("photo_id").isNull()
                     | F.col("created_at").isNull(), "null_value")
              .when(F.col("_user_known").isNull(), "unknown_user")
              .when(F.col("_photo_known").isNull(), "unknown_photo"))
    return marked.select("user_id", "photo_id", "created_at", reason.alias("reason"))


def micros(column: str = "created_at"):
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def session_rows(likes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Like rows that take part in sessions, tagged with their gap-wide time bucket."""
    gap = gap_minutes * 60 * 1_000_000
    return (likes.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .select("user_id", "photo_id", "created_at",
                    F.floor(micros() / gap).alias("bucket")))


def buckets_in_sessions(summaries: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bucket summaries with ``session``, the time at which the bucket's session started."""
    gap = gap_minutes * 60 * 1_000_000
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    previous_bucket = F.lag("bucket").over(by_bucket)
    previous_last = F.lag(micros("last_at")).over(by_bucket)
    starts = (previous_bucket.isNull() | (previous_bucket != F.col("bucket") - 1)
              | (previous_last < micros("first_at") - gap))
    flagged = summaries.withColumn("start_at", F.when(starts, F.col("first_at")))
    running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("session", F.last("start_at", ignorenulls=True).over(running))


def sessions_from_buckets(summaries: DataFrame, pairs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from bucket summaries and distinct (user, bucket, photo), as a stream keeps them."""
    assigned = buckets_in_sessions(summaries, gap_minutes)
    stats = assigned.groupBy("user_id", "session").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"),
        F.sum("like_rows").alias("like_rows"))
    photos = (pairs.join(assigned.select("user_id", "bucket", "session"), ["user_id", "bucket"])
              .groupBy("user_id", "session").agg(F.countDistinct("photo_id").alias("photos")))
    return (stats.join(photos, ["user_id", "session"], "left")
            .select("user_id", "session_start", "session_end",
                    F.col("like_rows").cast(T.LongType()).alias("like_rows"),
                    F.coalesce("photos", F.lit(0).cast(T.LongType())).alias("photos")))


def like_sessions(likes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's likes grouped into sessions split by gaps of more than ``gap_minutes``.

    Skew-safe gaps-and-islands: times are cut into buckets one gap wide.
    Within a bucket every like after the first has a predecessor less than a
    gap before it, so all likes of a (user, bucket) belong to one session,
    and only the bucket's first like can start a session: it does when the
    user's previous non-empty bucket is not the adjacent one, or ended more
    than a gap earlier. The per-user window therefore runs over bucket
    summaries, at most (time span / gap) rows per user however many likes a
    heavy liker has; the likes themselves are read and shuffled once, partially
    aggregated by (user, bucket, photo). A
    gap of exactly ``gap_minutes`` continues a session. Bucket summaries are
    order-independent, so the streaming form in
    :mod:`snapmetrics.streaming.likes` gives the same result.
    """
    span = (F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("like_rows").alias("like_rows"))
    # Both uses of per_photo must need the same rows and columns for its shuffle to be reused, hence
    # two conditions that always hold: known buckets here, and a positive number of likes below.
    rows = session_rows(likes, gap_minutes).where("bucket IS NOT NULL")
    per_photo = rows.groupBy("user_id", "bucket", "photo_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count("*").alias("like_rows"))
    sessions = buckets_in_sessions(
        per_photo.groupBy("user_id", "bucket").agg(*span).where("like_rows > 0"), gap_minutes)
    return (per_photo.join(sessions.select("user_id", "bucket", "session"), ["user_id", "bucket"])
            .groupBy("user_id", "session").agg(*span, F.countDistinct("photo_id").alias("photos"))
            .select("user_id", F.col("first_at").alias("session_start"), F.col("last_at").alias("session_end"),
                    "like_rows", "photos"))


LIKE_STATE_SQL = """
SELECT user_id, photo_id, min(created_at) AS first_liked_at, max(created_at) AS last_liked_at,
       count(*) AS like_rows
FROM likes WHERE user_id IS NOT NULL AND photo_id IS NOT NULL GROUP BY 1, 2"""

QUARANTINE_LIKES_SQL = """
SELECT l.user_id, l.photo_id, l.created_at,
       CASE WHEN l.user_id IS NULL OR l.photo_id IS NULL OR l.created_at IS NULL THEN 'null_value'
            WHEN l.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) THEN 'unknown_user'
            WHEN l.photo_id NOT IN (SELECT id FROM photos WHERE id IS NOT NULL) THEN 'unknown_photo'
       END AS reason
FROM likes l"""

LIKE_SESSIONS_SQL = """
WITH r AS (SELECT user_id, photo_id, created_at,
                  lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS prev
           FROM likes WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY created_at
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM r)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS like_rows, count(DISTINCT photo_id) AS photos
FROM s GROUP BY user_id, sid"""
