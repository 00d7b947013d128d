"""Spelling-insensitive grouping of usernames, hashtags and interaction types.

Stored text varies in case, surrounding white space and Unicode form. These
reports group on the folded key of :mod:`snapmetrics.functions.text`. Each
key is folded once per row by a vectorised UDF; everything after it is plain
aggregation and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.text import fold, fold_tag


def duplicate_usernames_folded(users: DataFrame) -> DataFrame:
    """Folded usernames held by more than one row, with the number of stored spellings."""
    stored = users.where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    return (stored.groupBy(fold("username").alias("username_key"))
            .agg(F.sum("n").alias("duplicate_count"), F.count(F.lit(1)).alias("spellings"))
            .where(F.col("duplicate_count") > 1))


def tag_canonical_ids(tags: DataFrame) -> DataFrame:
    """Map each tag id to the smallest id sharing its folded name (NULL names map to themselves).

    Per-key minima and sizes are aggregated and joined back on the key,
    rather than windowed, so a popular name never sits whole in one task.
    """
    keyed = tags.select("id", "tag_name", fold_tag("tag_name").alias("name_key"))
    groups = (keyed.where(F.col("name_key").isNotNull()).groupBy("name_key")
              .agg(F.min("id").alias("group_min"), F.count(F.lit(1)).alias("group_rows")))
    joined = keyed.join(groups, "name_key", "left")
    return joined.select(
        "id", "tag_name", "name_key",
        F.when(F.col("name_key").isNull(), F.col("id")).otherwise(F.col("group_min"))
        .alias("canonical_id"),
        F.when(F.col("name_key").isNull(), F.lit(1).cast(T.LongType()))
        .otherwise(F.col("group_rows")).alias("variants"))


def tag_usage_canonical(tags: DataFrame, photo_tags: DataFrame, photos: DataFrame,
                        mapping: DataFrame | None = None) -> DataFrame:
    """Distinct photos, distinct posters and link rows per canonical hashtag.

    ``mapping`` is the output of :func:`tag_canonical_ids` (computed when not
    given). Distinct photos and posters are counted on separate branches
    joined on the canonical id, avoiding ``Expand``.
    """
    mapping = mapping if mapping is not None else tag_canonical_ids(tags)
    canon = mapping.select(F.col("id").alias("tag_id"), "canonical_id")
    links = photo_tags.where(F.col("tag_id").isNotNull() & F.col("photo_id").isNotNull()) \
        .join(canon, "tag_id")
    owned = photos.select(F.col("id").alias("photo_id"), F.col("user_id").alias("owner"))
    linked = links.join(owned, "photo_id")
    counts = linked.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("links"),
                                                F.countDistinct("photo_id").alias("photos"))
    posters = linked.groupBy("canonical_id").agg(F.countDistinct("owner").alias("posters"))
    keys = mapping.where(F.col("id") == F.col("canonical_id")) \
        .select("canonical_id", "name_key")
    return (counts.join(posters, "canonical_id").join(keys, "canonical_id", "left")
            .select("canonical_id", "name_key", "photos", "posters", "links"))


def interaction_types_folded(interactions: DataFrame) -> DataFrame:
    """Interactions per folded engagement type: rows, distinct whole rows, stored spellings.

    Rows are first counted per distinct whole row (grouping treats NULLs as
    equal), then per stored type, so only the few stored types are folded;
    NULL types form one group.
    """
    whole = interactions.groupBy(*interactions.columns).agg(F.count(F.lit(1)).alias("copies"))
    stored = whole.groupBy("engagement_type").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    return stored.withColumn("type_key", fold("engagement_type")).groupBy("type_key").agg(
        F.sum("copies").alias("interaction_rows"), F.sum("rows").alias("distinct_rows"),
        F.count("engagement_type").alias("spellings"))
