"""Ranks computed on score histograms.

A plain ``rank().over(Window.orderBy(...))`` moves every row into a single
partition, and ``Window.partitionBy(owner)`` puts a hot owner's rows into one
task. Both are avoided here: rows are first counted per (partition keys,
score) — a partially aggregated, skew-proof shuffle — and the window runs
over that histogram only. ``rank`` is one plus the number of rows with a
strictly higher score; ``dense_rank`` is the position of the score among the
distinct scores. The histogram is then joined back on (keys, score).

Size bound: with non-negative integer scores, k distinct scores in a group
need a score total of at least k(k-1)/2, so a histogram has at most
sqrt(2 * total) + 1 rows per group, where ``total`` is the sum of the scores
(e.g. like plus comment rows). Adaptive execution broadcasts it when its
measured size is under the broadcast threshold and otherwise joins it with a
skew-split sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def score_ranks(df: DataFrame, score: str, partition_by: Sequence[str] = (),
                dense: bool = False) -> DataFrame:
    """Return (partition keys, score, rank) with one row per distinct score."""
    keys = list(partition_by)
    hist = df.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc())
    if dense:
        rank = F.row_number().over(order)
    else:
        above = F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(above, F.lit(0)) + 1
    return hist.select(*keys, score, rank.cast(T.IntegerType()).alias("_rank"))


def with_rank(df: DataFrame, score: str, rank_col: str, partition_by: Sequence[str] = (),
              dense: bool = False) -> DataFrame:
    """Add ``rank_col``: the (dense) rank of ``score`` descending within ``partition_by``.

    ``score`` and the partition keys must be non-NULL.
    """
    keys = list(partition_by)
    ranks = score_ranks(df, score, keys, dense).withColumnRenamed("_rank", rank_col)
    return df.join(ranks, on=keys + [score], how="inner")
