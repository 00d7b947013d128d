"""Building blocks for the streaming jobs.

Sources are Parquet file streams over a table's files, so new files dropped
into a table folder are picked up in arrival order. Every query keeps a
checkpoint (offsets, commits and state) under the session's checkpoint
folder; restarting a query with the same checkpoint resumes where it
stopped, with no row lost or counted twice.

Two sinks are used:

- the Parquet file sink, exactly-once through its own metadata log, for
  append-only outputs (de-duplicated rows, follow-backs);
- an *update log* for running counts: each micro-batch writes the groups it
  changed to ``{path}/batch_id={n}``, overwriting that folder if the batch
  is replayed after a failure, so the log is idempotent. Counts only grow,
  so the current value of a group is the maximum over the log.

No query uses a watermark: these jobs count late rows however late they
arrive, so state is kept for every key, in the RocksDB state store the
session configures, which spills to local disk and checkpoints
incrementally.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapmetrics.sources.tables import conform, table_path


def stream_table(spark: SparkSession, location: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``location`` as a stream, cast to its declared schema like a batch read.

    The path is written as a pattern that fits only itself, because Spark
    streams a single file by pattern only; a folder streams its part files.
    """
    path = table_path(location, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(f"{path[:-1]}[{path[-1]}]"), name)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _unique(name: str) -> str:
    """Query names must be unique among a session's active queries."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def start_append(stream: DataFrame, path: str, checkpoint: str, name: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append ``stream`` to a Parquet folder with the exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append").queryName(_unique(name))
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_update_log(aggregate: DataFrame, path: str, checkpoint: str, name: str,
                     available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed groups to ``{path}/batch_id={n}``, idempotently."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (aggregate.writeStream.outputMode("update").queryName(_unique(name))
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(spark: SparkSession, path: str, keys: Sequence[str],
                  counters: Sequence[str]) -> DataFrame:
    """Current value of monotone counters per key from an update log (NULL keys form groups)."""
    log = spark.read.parquet(path)
    return log.groupBy(*keys).agg(*[F.max(c).alias(c) for c in counters])


def running_count(stream: DataFrame, keys: Sequence[str], alias: str,
                  distinct: str | None = None) -> DataFrame:
    """Streaming count of rows per ``keys``, or of distinct non-NULL ``distinct`` values.

    Distinct counts are a de-duplication on (keys, value) followed by a
    count, since streaming aggregates cannot count distinct values directly.
    """
    if distinct is None:
        return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
    firsts = stream.where(F.col(distinct).isNotNull()).dropDuplicates([*keys, distinct])
    return firsts.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal, keeping the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])
