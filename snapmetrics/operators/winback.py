"""Win-back of quiet users: what each responded to most, and who is about to fall silent."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import zero_if_null
from snapmetrics.operators.activity import low_activity_users
from snapmetrics.operators.canonical import tag_canonical_ids
from snapmetrics.plans.storage import reliable_checkpoint


def interests(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (id, photo_id, owner): existing photos a user liked or commented on, their own excepted."""
    touched = (likes.select("user_id", "photo_id").unionByName(comments.select("user_id", "photo_id"))
               .where("user_id IS NOT NULL AND photo_id IS NOT NULL").distinct())
    owned = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
    return (touched.join(owned, "photo_id").where(~F.col("user_id").eqNullSafe(F.col("owner")))
            .select(F.col("user_id").alias("id"), "photo_id", "owner"))


def photo_hashtags(tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Distinct (photo_id, canonical_id): the hashtags of each photo, all spellings of a name as one."""
    names = tag_canonical_ids(tags).select(F.col("id").alias("tag_id"), "canonical_id")
    return (photo_tags.where("photo_id IS NOT NULL").join(names, "tag_id")
            .select("photo_id", "canonical_id").distinct())


def most_frequent(rows: DataFrame, value: str, favourite: str, photos: str) -> DataFrame:
    """(id, favourite, photos): the value on most rows of each id; the smaller value wins a tie.

    Two partial aggregates, so a user with very many rows is never sorted in one task.
    """
    counts = rows.groupBy("id", value).agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("id").agg(F.max(F.struct("n", (-F.col(value)).alias("minus"))).alias("top"))
    return top.select("id", (-F.col("top.minus")).alias(favourite), F.col("top.n").alias(photos))


def reengagement_audience(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                          tags: DataFrame, photo_tags: DataFrame, ceiling: int = 50) -> DataFrame:
    """Every inactive or low-activity user with the hashtag and creator on most photos they responded to.

    Users are those of :func:`low_activity_users`. Without a hashtag or creator
    to name, the id is NULL and the count 0. Likes and comments of all other
    users are dropped before anything is joined to them.
    """
    quiet = reliable_checkpoint(low_activity_users(users, photos, likes, comments, ceiling).select("id", "username"))
    own = lambda events: events.join(quiet.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    liked = reliable_checkpoint(interests(photos, own(likes), own(comments)))
    tag = most_frequent(liked.join(photo_hashtags(tags, photo_tags), "photo_id"),
                        "canonical_id", "favourite_tag", "tag_photos")
    known_owner = users.where("id IS NOT NULL").select(F.col("id").alias("owner")).distinct()
    creator = most_frequent(liked.join(known_owner, "owner", "left_semi"),
                            "owner", "favourite_creator", "creator_photos")
    return (quiet.join(tag, "id", "left").join(creator, "id", "left")
            .select("id", "username", "favourite_tag", *zero_if_null("tag_photos"),
                    "favourite_creator", *zero_if_null("creator_photos")))


# Risk of falling silent ------------------------------------------------------------------

#: What is known about a user at the end of a period, all counts on a log scale.
CHURN_FEATURES = ("events", "recent_events", "likes", "comments", "posts", "previous_events", "past_events",
                  "idle_share", "periods_known")


def activity_periods(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                     days: int = 90) -> DataFrame:
    """One row per user and period of ``days`` with events; period 0 ends with the latest event of all.

    ``silent_after`` tells whether the user had no event in the next period, and
    the features only use events up to the end of their own period. A user has
    at most one row per period of the history, so the window over a user's
    periods stays small however active the user is.
    """
    kinds = {"posts": photos.select("user_id", F.col("created_dat").alias("at")),
             "likes": likes.select("user_id", F.col("created_at").alias("at")),
             "comments": comments.select("user_id", F.col("created_at").alias("at"))}
    events = None
    for kind, rows in kinds.items():
        rows = rows.where("user_id IS NOT NULL AND at IS NOT NULL").withColumn("kind", F.lit(kind))
        events = rows if events is None else events.unionByName(rows)
    events = events.join(users.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
    end = events.agg(F.max("at").alias("end"))
    length = days * 86_400_000_000
    age = F.expr("timestampdiff(MICROSECOND, at, end)")
    placed = (events.crossJoin(F.broadcast(end))  # one row: the latest time
              .select("user_id", "kind", "at", F.floor(age / length).alias("period"),
                      (age % length).alias("before_end")))
    count_of = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
    periods = placed.groupBy(F.col("user_id").alias("id"), "period").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("before_end") < length // 3, 1)).alias("recent_events"),
        *map(count_of, kinds), F.max("at").alias("last_active"),
        (F.min("before_end") / length).alias("idle_share"))
    in_order = Window.partitionBy("id").orderBy(F.desc("period"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return periods.select(
        "*", F.when(F.lag("period").over(in_order) == F.col("period") + 1, F.lag("events").over(in_order))
        .otherwise(0).alias("previous_events"),
        F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("past_events"),
        (F.coalesce(F.max("period").over(earlier), F.col("period")) - F.col("period")).alias("periods_known"),
        (~F.lead("period").over(in_order).eqNullSafe(F.col("period") - 1)).cast("double").alias("silent_after"))


def churn_risk_scores(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                      days: int = 90) -> DataFrame:
    """The chance that each user active in the last ``days`` has no event in the next ``days``.

    The history is cut at one date every ``days``. Each user active before such
    a date is one past case, described by what was known then and labelled by
    the period that followed; a logistic regression learns from all of them.
    Where the past holds no case, or only one outcome, everyone gets the same
    risk: that outcome, or 0.5.
    """
    periods = reliable_checkpoint(activity_periods(users, photos, likes, comments, days))
    logged = [F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in CHURN_FEATURES]
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in CHURN_FEATURES], outputCol="features")
    cases = assembler.transform(periods.select("id", "period", "events", "last_active", "silent_after", *logged))
    past, now = cases.where("period > 0"), cases.where("period = 0")
    seen = past.agg(F.min("silent_after").alias("low"), F.max("silent_after").alias("high")).first()
    if seen.low == seen.high:
        scored = now.withColumn("churn_risk", F.lit(0.5 if seen.low is None else seen.low))
    else:
        model = LogisticRegression(labelCol="silent_after", regParam=1e-4).fit(past)
        scored = model.transform(now).withColumn("churn_risk", vector_to_array("probability")[1])
    return scored.select("id", "last_active", F.col("events").alias("events_90d"), "churn_risk")
