"""Joins whose output is far larger than their input on a few keys.

Adaptive execution splits a partition by the bytes it reads. A key with a
million rows on one side and thousands on the other reads little and makes
billions of rows, all in one task. Here such a key is dealt over as many blocks
as its output needs: its longer side is split among them, and its shorter side
is copied to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_output(left: DataFrame, right: DataFrame, key: str, pairs_per_block: int = 10_000_000) -> DataFrame:
    """Inner join on ``key`` in which no task has to make all pairs of a heavy key.

    The result is that of ``left.join(right, key)``, plus a column ``block``.
    """
    counts = (left.groupBy(key).agg(F.count("*").alias("n_left"))
              .join(right.groupBy(key).agg(F.count("*").alias("n_right")), key))
    pairs = F.col("n_left").cast("double") * F.col("n_right")
    heavy = counts.where(pairs > pairs_per_block).select(
        key, F.least(F.ceil(pairs / pairs_per_block), F.greatest("n_left", "n_right")).cast("int").alias("blocks"),
        (F.col("n_left") >= F.col("n_right")).alias("split_left"))

    def dealt(side: DataFrame, is_left: bool) -> DataFrame:
        own = F.array(F.pmod(F.xxhash64(*side.columns), F.col("blocks")).cast("int"))
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        places = (F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                  .when(F.col("split_left") == F.lit(is_left), own).otherwise(every))
        return side.join(heavy, key, "left").select(*side.columns, F.explode(places).alias("block"))

    return dealt(left, True).join(dealt(right, False), [key, "block"])
