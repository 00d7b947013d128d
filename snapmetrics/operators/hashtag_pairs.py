"""Which hashtags go together on the same photos more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators.canonical import tag_canonical_ids
from snapmetrics.plans.storage import reliable_checkpoint


def tag_cooccurrence_lift(photos: DataFrame, tags: DataFrame, photo_tags: DataFrame) -> DataFrame:
    """Per month, pairs of hashtags with a lift above 1, with their support.

    support = photos with both / all photos of the month, and lift = support
    over what independent use would give. All spellings of a name are one
    hashtag. A photo's hashtags are gathered in one small set, at most as large
    as the vocabulary, and pairs are made from that set, so photos are shuffled
    once and pairs are counted before they are shuffled. Whether a lift is above
    1 is decided in exact arithmetic.
    """
    spelled = reliable_checkpoint(tag_canonical_ids(tags).select("id", "name_key", "canonical_id"))
    dated = (photos.where("id IS NOT NULL AND created_dat IS NOT NULL")
             .select(F.col("id").alias("photo_id"), F.trunc("created_dat", "month").alias("month")))
    tagged = reliable_checkpoint(
        photo_tags.join(spelled.select(F.col("id").alias("tag_id"), "canonical_id"), "tag_id")
        .join(dated, "photo_id").groupBy("month", "photo_id")
        .agg(F.array_sort(F.collect_set("canonical_id")).alias("hashtags")))
    all_photos = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    uses = (tagged.select("month", F.explode("hashtags").alias("tag"))
            .groupBy("month", "tag").agg(F.count(F.lit(1)).alias("uses")))
    pairs = (tagged.where(F.size("hashtags") > 1)
             .select("month", "hashtags", F.posexplode("hashtags").alias("at", "tag_a"))
             .select("month", "tag_a", F.explode(F.expr("slice(hashtags, at + 2, size(hashtags))")).alias("tag_b"))
             .groupBy("month", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("pair_photos")))
    counted = pairs.join(all_photos, "month")
    for end in "ab":
        counted = (counted.join(uses.select("month", F.col("tag").alias(f"tag_{end}"), F.col("uses").alias(f"uses_{end}")),
                                ["month", f"tag_{end}"])
                   .join(spelled.where("id = canonical_id")
                         .select(F.col("id").alias(f"tag_{end}"), F.col("name_key").alias(f"name_{end}")), f"tag_{end}"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    together, expected = wide("pair_photos") * wide("n"), wide("uses_a") * wide("uses_b")
    return counted.where(together > expected).select(
        "month", "tag_a", "tag_b", "name_a", "name_b", "pair_photos",
        (F.col("pair_photos") / F.col("n")).alias("support"),
        (together.cast("double") / expected.cast("double")).alias("lift"))
