"""How operators of this package run Python code over a text column.

A measure is a plain function from a list of texts to a dict of equally long
columns. :func:`text_function` turns it into a column expression that Spark
evaluates in Arrow batches next to the data, so no text is shuffled and memory
is bounded by one batch. A null text reaches the measure as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows and bytes handed to Python at once. Texts have no greatest length, so both are far below Spark's own.
BATCH_ROWS, BATCH_BYTES = 2000, 2 << 20
Measure = Callable[[list[str]], dict[str, Sequence]]


def bound_batches() -> None:
    """Set the session's Arrow batches to at most ``BATCH_ROWS`` rows and about ``BATCH_BYTES`` bytes.

    A longer text is never cut.
    """
    conf, prefix = SparkSession.active().conf, "spark.sql.execution.arrow."
    if not 0 < int(conf.get(prefix + "maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set(prefix + "maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set(prefix + "maxBytesPerBatch", f"{BATCH_BYTES}b")


def text_function(measure: Measure, schema: str) -> Callable[[Column], Column]:
    """A function of a string column that returns a struct column with ``schema``, in bounded batches."""
    bound_batches()

    @F.pandas_udf(schema)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(measure(texts.tolist()))

    return lambda text: measured(F.coalesce(text, F.lit("")))


def measure_texts(docs: DataFrame, function: Callable[[Column], Column],
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, then the fields that ``function`` returns.

    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    return (docs.select(F.col(id_col), function(F.col(text_col)).alias("measured"))
            .select(id_col, "measured.*"))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def id_share(id_col: Column, parts: int) -> Column:
    """Which of ``parts`` equal shares an id belongs to, the same at every size of table."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % parts


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast if it is counted to be small, else left to an ordinary join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def row_key(id_col: Column, text_col: Column) -> Column:
    """An id with a hash of the text, as one key that equals itself also where parts are null."""
    return F.struct(id_col.alias("id"), F.xxhash64(text_col).alias("text_hash"))


def bounded_sample(rows: DataFrame, id_col: str, most_rows: int) -> DataFrame:
    """The rows with the lowest hashes of their id, ``most_rows`` ids at most; small enough to broadcast."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most_rows)


def agreed_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """(id, label) per id whose rows all carry the same label, 0 or 1."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    return (known.groupBy(id_col).agg(F.min(label_col).alias("low"), F.max(label_col).alias("high"))
            .where("low = high").select(id_col, F.col("low").alias(label_col)))
