"""When posts do well: hours of the day, hashtags that were trending, and months that few creators owned."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmetrics.functions.numeric import zero_if_null
from snapmetrics.operators.canonical import tag_canonical_ids
from snapmetrics.operators.engagement import MONTHLY_CREATOR_DENSE_RANK_SQL, monthly_creator_dense_rank
from snapmetrics.operators.winback import photo_hashtags
from snapmetrics.plans.storage import reliable_checkpoint


# Hours of the day ------------------------------------------------------------------------

def posting_hour_effect(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """How much better or worse posts of an hour do than their creators' posts usually do.

    Least squares of ln(1 + likers + comments) on a level for each creator and an
    effect for each hour. Levels can be eliminated creator by creator, which leaves
    one equation per hour: however many creators there are, only sums over pairs
    of hours reach the driver. Hours that no creator connects are each measured
    against their own group, so the effects of every group sum to 0.
    """
    known = users.where("id IS NOT NULL").select(F.col("id").alias("owner")).distinct()
    posts = (photos.where("created_dat IS NOT NULL").select("id", F.col("user_id").alias("owner"), F.hour("created_dat").alias("hour"))
             .join(known, "owner", "left_semi"))
    likers = likes.groupBy(F.col("photo_id").alias("id")).agg(F.countDistinct("user_id").alias("likers"))
    written = comments.groupBy(F.col("photo_id").alias("id")).agg(F.countDistinct("id").alias("comments"))
    measured = posts.join(likers, "id", "left").join(written, "id", "left").select("owner", "hour", *zero_if_null("likers", "comments"))
    cells = reliable_checkpoint(measured.groupBy("owner", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log1p((F.col("likers") + F.col("comments")).cast("double"))).alias("y")))
    levels = cells.groupBy("owner").agg(F.sum("n").alias("all_n"), F.sum("y").alias("all_y"))
    hours = (cells.join(levels, "owner").groupBy("hour")
             .agg(F.sum("n").alias("photos"), F.count(F.lit(1)).alias("creators"),
                  F.sum(F.col("y") - F.col("n") * F.col("all_y") / F.col("all_n")).alias("excess"))).orderBy("hour").collect()
    shared = (cells.join(levels, "owner").join(cells.select("owner", F.col("hour").alias("other"), F.col("n").alias("m")), "owner")
              .where("hour != other").groupBy("hour", "other").agg(F.sum(F.col("n") * F.col("m") / F.col("all_n")).alias("w")).collect())
    place = {row.hour: i for i, row in enumerate(hours)}
    weights = np.zeros((len(hours), len(hours)))
    for row in shared:
        weights[place[row.hour], place[row.other]] = row.w
    connected = np.eye(len(hours), dtype=bool) | (weights > 0)
    for _ in hours:
        connected = connected @ connected
    # Asking each group to sum to 0 makes the solution unique.
    system = np.diag(weights.sum(axis=1)) - weights + connected * max(1.0, weights.max(initial=0.0))
    effects = np.linalg.solve(system, [row.excess for row in hours]) if hours else []
    return photos.sparkSession.createDataFrame(
        [(row.hour, row.photos, row.creators, float(effect)) for row, effect in zip(hours, effects)],
        "posting_hour int, photos bigint, creators bigint, effect double")


# Trending hashtags -------------------------------------------------------------------------

def daily_interactions(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """(photo_id, day, n): first likes of each user and comments on existing photos."""
    first_likes = (likes.where("user_id IS NOT NULL AND created_at IS NOT NULL")
                   .groupBy("user_id", "photo_id").agg(F.min("created_at").alias("created_at")))
    days = lambda rows: rows.where("created_at IS NOT NULL").select("photo_id", F.to_date("created_at").alias("day"))
    return (days(first_likes).unionByName(days(comments)).groupBy("photo_id", "day").agg(F.count(F.lit(1)).alias("n"))
            .join(photos.select(F.col("id").alias("photo_id")), "photo_id", "left_semi"))


def best_bursts(own: np.ndarray, until: np.ndarray, total: np.ndarray, rate: float, cost: float) -> list[tuple]:
    """(first, last, weight) of the non-overlapping runs of days with the highest total weight.

    ``own`` are a hashtag's interactions on its active days, ``total`` those of all
    photos on these days, and ``until`` those up to and including each of them.
    """
    gain, drift = own * math.log(2), math.log1p(rate)
    outside, inside, begun, found = 0.0, -math.inf, 0, []
    chosen: list = []  # runs behind the best total outside of a burst, each linked to those before it
    behind: list = []
    for day in range(len(own)):
        going = inside + gain[day] - drift * (until[day] - until[day - 1]) if day else -math.inf
        fresh = outside + gain[day] - drift * total[day] - cost
        if fresh > going:
            inside, begun, behind = fresh, day, chosen
        else:
            inside = going
        if inside > outside:
            outside, chosen = inside, [(begun, day), behind]
    while chosen:
        (first, last), chosen = chosen
        seen = until[last] - until[first] + total[first]
        found.append((first, last, gain[first:last + 1].sum() - drift * seen - cost))
    return found[::-1]


def tag_burst_periods(photos: DataFrame, likes: DataFrame, comments: DataFrame, tags: DataFrame,
                      photo_tags: DataFrame) -> DataFrame:
    """Periods in which a hashtag's photos drew about twice their usual share of likes and comments.

    A run of days weighs r ln 2 - d ln(1 + p) - ln n, for r of d interactions on
    the hashtag's photos, its usual share p and n days of history: the evidence
    for a doubled share, less the price of naming a period. The runs with the
    highest total are found by one pass over a hashtag's active days (a two-state
    model of bursts, after Kleinberg, KDD 2002). Interactions are counted per day
    first, so a hashtag is a series no longer than the history, however popular.
    """
    counted = reliable_checkpoint(daily_interactions(photos, likes, comments))
    total = counted.groupBy("day").agg(F.sum("n").alias("total"))
    in_order = Window.orderBy("day")  # one row per day
    total = reliable_checkpoint(total.withColumn("until", F.sum("total").over(in_order)))
    history = total.agg(F.sum("total").alias("d"), (F.datediff(F.max("day"), F.min("day")) + 1).alias("n")).first()
    series = (counted.join(photo_hashtags(tags, photo_tags), "photo_id")
              .groupBy("canonical_id", "day").agg(F.sum("n").alias("own")).join(total, "day"))

    def bursts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        own = days["own"].to_numpy()
        runs = best_bursts(own, days["until"].to_numpy(), days["total"].to_numpy(), own.sum() / history.d, math.log(history.n))
        return pd.DataFrame([(days["canonical_id"][0], days["day"][a], days["day"][b], own[a:b + 1].sum(), weight)
                             for a, b, weight in runs],
                            columns=["canonical_id", "burst_start", "burst_end", "interactions", "weight"])

    found = series.groupBy("canonical_id").applyInPandas(
        bursts, "canonical_id bigint, burst_start date, burst_end date, interactions bigint, weight double")
    names = tag_canonical_ids(tags).select(F.col("id").alias("canonical_id"), "name_key")
    return found.join(names, "canonical_id").select(
        "canonical_id", "name_key", "burst_start", "burst_end", "interactions", "weight")


# Concentration -------------------------------------------------------------------------------

def engagement_concentration(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Per month, how much of all engagement the leading creators hold.

    ``top10_share`` is the part of the ten strongest creators, ``half_creators``
    the fewest who hold half of it, and ``gini`` 0 if all are equal. Creators of a
    month are first counted by engagement, so the windows only run over its distinct
    values, which are few (see :mod:`snapmetrics.plans.ranking`).
    """
    engaged = monthly_creator_dense_rank(users, photos, likes, comments)
    values = engaged.groupBy("month", "engagement").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("month")
    above = month.orderBy(F.desc("engagement")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("engagement") * F.col("n")
    ranked = values.select("month", "engagement", "n", F.sum("n").over(month).alias("creators"), F.sum(held).over(month).alias("total"),
                           F.coalesce(F.sum("n").over(above), F.lit(0)).alias("ahead"),
                           F.coalesce(F.sum(held).over(above), F.lit(0)).alias("ahead_held"))
    in_top = F.greatest(F.lit(0), F.least(F.col("n"), 10 - F.col("ahead")))
    half_here = (F.col("ahead_held") < F.col("total") / 2) & (F.col("ahead_held") + held >= F.col("total") / 2)
    needed = F.ceil((F.col("total") / 2 - F.col("ahead_held")) / F.col("engagement"))
    spread = (held * (F.col("creators") - 2 * F.col("ahead") - F.col("n"))).cast("double")
    return ranked.groupBy("month", "creators", F.col("total").alias("total_engagement")).agg(
        (F.sum(in_top * F.col("engagement")) / F.first("total")).alias("top10_share"),
        F.min(F.when(half_here, F.col("ahead") + needed)).cast("long").alias("half_creators"),
        (F.sum(spread) / F.first("creators") / F.first("total")).alias("gini"))


ENGAGEMENT_CONCENTRATION_SQL = f"""
WITH m AS ({MONTHLY_CREATOR_DENSE_RANK_SQL}),
r AS (SELECT month, engagement AS e, row_number() OVER w AS i, sum(engagement) OVER (w ROWS UNBOUNDED PRECEDING) AS held,
             count(*) OVER (PARTITION BY month) AS n, sum(engagement) OVER (PARTITION BY month) AS total
      FROM m WINDOW w AS (PARTITION BY month ORDER BY engagement DESC, id))
SELECT month, CAST(n AS BIGINT) AS creators, CAST(total AS BIGINT) AS total_engagement,
       CAST(sum(CASE WHEN i <= 10 THEN e ELSE 0 END) AS DOUBLE) / total AS top10_share,
       min(CASE WHEN 2 * held >= total THEN i END) AS half_creators,
       CAST(sum(e * (n + 1 - 2 * i)) AS DOUBLE) / (n * total) AS gini
FROM r GROUP BY month, n, total"""
