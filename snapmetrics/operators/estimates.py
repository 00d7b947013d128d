"""Fast approximate distinct counts.

Exact distinct counts shuffle every distinct (group, value) pair. These
estimates keep one HyperLogLog sketch per group instead: partial sketches
are built map-side and merged after a shuffle of one small sketch per group
and partition, so cost no longer grows with the number of distinct values.
A relative standard deviation of about 1% keeps estimates within 5% of the
exact count for all but a vanishing share of groups. Where there are many
groups, most of them small, sketches that start as a short list of values are
used; the few groups of an hourly report take dense ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.operators import measures as M


def approx_creator_likers(photos: DataFrame, likes: DataFrame, comments: DataFrame,
                          log_registers: int = 14) -> DataFrame:
    """Estimated distinct likers and comments over each owner's photos.

    One row per non-NULL photo owner, whether or not the owner is a user.
    """
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, log_registers))
    owners = M.photo_owners(photos)
    owner_ids = photos.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("owner")).distinct()
    liked = (likes.where(F.col("photo_id").isNotNull()).join(owners, "photo_id")
             .groupBy("owner").agg(estimate("user_id").alias("approx_likers")))
    commented = (comments.where(F.col("photo_id").isNotNull()).join(owners, "photo_id")
                 .groupBy("owner").agg(estimate("id").alias("approx_comments")))
    out = owner_ids.join(liked, "owner", "left").join(commented, "owner", "left")
    zero = F.lit(0.0)
    return out.select(F.col("owner").alias("user_id"),
                      F.coalesce(F.col("approx_likers").cast(T.DoubleType()), zero).alias("approx_likers"),
                      F.coalesce(F.col("approx_comments").cast(T.DoubleType()), zero)
                      .alias("approx_comments"))


def approx_hourly_likers(likes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour of day of the likes: exact rows, estimated distinct likers and photos."""
    return likes.groupBy(F.hour("created_at").alias("like_hour")).agg(
        F.count(F.lit(1)).alias("like_rows"),
        F.approx_count_distinct("user_id", rsd).cast(T.DoubleType()).alias("approx_likers"),
        F.approx_count_distinct("photo_id", rsd).cast(T.DoubleType()).alias("approx_photos"))
