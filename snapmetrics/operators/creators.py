"""Creators over time and in full: retention, tags used, shares received, and what active people post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.numeric import zero_if_null
from snapmetrics.functions.text import fold
from snapmetrics.operators import measures as M
from snapmetrics.plans.ranking import with_rank
from snapmetrics.plans.storage import reliable_checkpoint


def creator_retention_curve(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Share of each month's posting creators who post again exactly N months later.

    A creator belongs to every month they post in. Creators meet themselves
    only, one row per month, so the join grows with months, not with posts.
    """
    month = (F.year("created_dat") * 12 + F.month("created_dat") - 1)
    active = (photos.where(F.col("created_dat").isNotNull()).select(F.col("user_id").alias("id"), month.alias("m"))
              .distinct().join(users.select("id"), "id", "left_semi"))
    pairs = active.join(active.withColumnRenamed("m", "later"), "id").where("later >= m")
    retained = pairs.groupBy("m", (F.col("later") - F.col("m")).alias("months_later")).agg(F.count("*").alias("n"))
    # One row holds all calendar months, to number the months up to the last one.
    months = (retained.where("months_later = 0").agg(F.max("m").alias("last"), F.collect_list(F.struct("m", "n")).alias("all"))
              .select("last", F.explode("all").alias("a")).select("last", "a.m", F.col("a.n").alias("active_creators")))
    grid = months.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("m"))))
    return (grid.join(retained, ["m", "months_later"], "left").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("active_month"),
        "months_later", "active_creators", F.coalesce("n", F.lit(0)).cast("long").alias("retained_creators"),
        (F.coalesce("n", F.lit(0)) / F.col("active_creators")).alias("retention")))


def user_photo_tag_totals(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                          photo_tags: DataFrame) -> DataFrame:
    """Photos liked, comments written and tags put on their own photos, for every user."""
    tags = (photo_tags.where(F.col("tag_id").isNotNull()).join(M.photo_owners(photos), "photo_id")
            .groupBy(F.col("owner").alias("uid"))
            .agg(F.count("*").alias("total_photo_tags"), F.countDistinct("tag_id").alias("distinct_tags")))
    totals = M.attach(users, M.likes_given(likes), M.comments_written(comments), tags)
    return totals.select("id", "username", F.col("likes_given").alias("total_likes_given"),
                         F.col("comments_written").alias("total_comments"), "total_photo_tags", "distinct_tags")


def creator_engagement_with_shares(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                                   interactions: DataFrame) -> DataFrame:
    """Posters ranked without gaps by distinct likers, comments and shares received over all time.

    Only shares are taken from the interaction log. Its few stored spellings
    are folded, not its rows.
    """
    spellings = (interactions.select("engagement_type").distinct()
                 .where(fold("engagement_type") == "share"))
    shares = (interactions.join(spellings, "engagement_type", "left_semi").join(M.photo_owners(photos).select(
        "photo_id", "owner"), "photo_id").groupBy(F.col("owner").alias("id"))
        .agg(F.countDistinct("interaction_id").alias("total_shares")))
    base = M.engagement(users, photos, likes, comments, posters_only=True)
    total = base.join(shares, "id", "left").select(
        "id", "username", F.col("likers_received").alias("total_likes"), F.col("comments_received").alias("total_comments"),
        *zero_if_null("total_shares"), (F.col("engagement") + F.coalesce("total_shares", F.lit(0))).alias("total_engagement"))
    return with_rank(total, "total_engagement", "engagement_rank", dense=True).select(
        "id", "username", "total_likes", "total_comments", "total_shares", "total_engagement", "engagement_rank")


def content_type_activity_correlation(users: DataFrame, photos: DataFrame, likes: DataFrame,
                                      comments: DataFrame) -> DataFrame:
    """Correlation of activity with the share of each stored content type among a user's typed photos.

    The population is every user with a typed photo; who never posts a type
    has a share of 0, which adds nothing to the sums and needs no row.
    """
    typed = (photos.where(F.col("content_type").isNotNull()).groupBy(F.col("user_id").alias("id"), "content_type")
             .agg(F.count("*").alias("n")).groupBy("id", fold("content_type").alias("type_key")).agg(F.sum("n").alias("photos")))
    sizes = typed.groupBy("id").agg(F.sum("photos").alias("typed_photos"))
    people = reliable_checkpoint(M.activity(users, photos, likes, comments).join(sizes, "id")
                                 .select("id", F.col("activity").cast("double").alias("activity"), "typed_photos"))
    whole = people.agg(F.count("*").alias("n"), F.avg("activity").alias("mean"), F.var_pop("activity").alias("variance")).first()
    share = F.col("photos") / F.col("typed_photos")
    sums = (typed.join(people, "id").groupBy("type_key").agg(
        F.count("*").alias("creators"), F.sum("photos").alias("photos"), F.min(share).alias("low"), F.max(share).alias("high"),
        F.sum(share).alias("s"), F.sum(share * share).alias("ss"),
        F.sum(share * (F.col("activity") - F.lit(whole["mean"]))).alias("both")))
    same = (F.col("creators") == whole.n) & (F.col("low") == F.col("high")) | F.lit(not whole.variance)
    spread = F.sqrt(F.lit(whole.variance) * whole.n * (F.col("ss") - F.col("s") * F.col("s") / whole.n))
    return sums.select("type_key", "creators", "photos",
                       F.when(~same, F.col("both") / spread).cast(T.DoubleType()).alias("correlation"))


# Equivalent SQL (DuckDB), run by the tests.
CREATOR_RETENTION_CURVE_SQL = """
WITH a AS (SELECT DISTINCT user_id AS u, date_trunc('month', created_dat) AS m FROM photos
           WHERE created_dat IS NOT NULL AND user_id IN (SELECT id FROM users)),
c AS (SELECT m, count(*) AS n FROM a GROUP BY m),
g AS (SELECT m, n, unnest(range(0, datediff('month', m, (SELECT max(m) FROM a)) + 1)) AS k FROM c),
r AS (SELECT x.m, datediff('month', x.m, y.m) AS k, count(*) AS r FROM a x JOIN a y ON x.u = y.u AND y.m >= x.m
      GROUP BY 1, 2)
SELECT CAST(g.m AS DATE) AS active_month, CAST(g.k AS INTEGER) AS months_later, n AS active_creators,
       coalesce(r, 0) AS retained_creators, coalesce(r, 0) / n AS retention
FROM g LEFT JOIN r ON g.m = r.m AND g.k = r.k"""

USER_PHOTO_TAG_TOTALS_SQL = """
SELECT u.id, u.username,
  (SELECT count(DISTINCT photo_id) FROM likes l WHERE l.user_id = u.id) AS total_likes_given,
  (SELECT count(DISTINCT c.id) FROM comments c WHERE c.user_id = u.id) AS total_comments,
  (SELECT count(t.tag_id) FROM photo_tags t JOIN photos p ON p.id = t.photo_id WHERE p.user_id = u.id) AS total_photo_tags,
  (SELECT count(DISTINCT t.tag_id) FROM photo_tags t JOIN photos p ON p.id = t.photo_id WHERE p.user_id = u.id)
    AS distinct_tags
FROM users u"""

CREATOR_ENGAGEMENT_WITH_SHARES_SQL = """
WITH l AS (SELECT p.user_id AS id, count(DISTINCT l.user_id) AS n FROM likes l JOIN photos p ON p.id = l.photo_id GROUP BY 1),
c AS (SELECT p.user_id AS id, count(DISTINCT c.id) AS n FROM comments c JOIN photos p ON p.id = c.photo_id GROUP BY 1),
s AS (SELECT p.user_id AS id, count(DISTINCT interaction_id) AS n FROM user_interactions i JOIN photos p ON p.id = i.photo_id
      WHERE lower(strip_accents(trim(engagement_type))) = 'share' GROUP BY 1),
t AS (SELECT u.id, u.username, coalesce(l.n, 0) AS total_likes, coalesce(c.n, 0) AS total_comments,
        coalesce(s.n, 0) AS total_shares, coalesce(l.n, 0) + coalesce(c.n, 0) + coalesce(s.n, 0) AS total_engagement
      FROM users u LEFT JOIN l ON l.id = u.id LEFT JOIN c ON c.id = u.id LEFT JOIN s ON s.id = u.id
      WHERE u.id IN (SELECT user_id FROM photos))
SELECT *, CAST(dense_rank() OVER (ORDER BY total_engagement DESC) AS INTEGER) AS engagement_rank FROM t"""

CONTENT_TYPE_ACTIVITY_CORRELATION_SQL = """
WITH t AS (SELECT user_id AS id, lower(strip_accents(trim(content_type))) AS k, count(*) AS n FROM photos
           WHERE content_type IS NOT NULL AND user_id IN (SELECT id FROM users) GROUP BY 1, 2),
p AS (SELECT id, sum(n) AS typed,
        (SELECT count(DISTINCT x.id) FROM photos x WHERE x.user_id = t.id)
        + (SELECT count(DISTINCT photo_id) FROM likes WHERE user_id = t.id)
        + (SELECT count(DISTINCT c.id) FROM comments c WHERE c.user_id = t.id) AS activity FROM t GROUP BY id),
g AS (SELECT k.k, p.id, p.activity, coalesce(t.n, 0) AS n, coalesce(t.n, 0) / p.typed AS share
      FROM p CROSS JOIN (SELECT DISTINCT k FROM t) k LEFT JOIN t ON t.id = p.id AND t.k = k.k)
SELECT k AS type_key, count(*) FILTER (WHERE n > 0) AS creators, CAST(sum(n) AS BIGINT) AS photos,
       CASE WHEN min(share) < max(share) AND min(activity) < max(activity) THEN corr(activity, share) END AS correlation
FROM g GROUP BY k"""
