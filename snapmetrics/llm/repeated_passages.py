"""Passages that occur twice anywhere in a corpus, found by a radix sort of its suffixes down to a fixed depth.

A passage of ``WINDOW`` bytes is repeated if two suffixes agree that far, so
suffixes are only sorted by their first ``WINDOW`` bytes. The sort runs in
passes, most significant digit first, and after each pass only groups of two or
more go on. The order of groups does not matter, so a digit is a hash of bytes.

One row for each suffix would be many times the corpus. Neighbouring suffixes
therefore share a row, a family, as long as one digit tells enough:

- Every window has an anchor, its run of ``DIGITS[0]`` bytes with the lowest hash.
  Equal windows have equal anchors at the same place. All starts that share an
  anchor are a family, and families whose anchor occurs once are done.
- Families that agree in all bytes of all their windows are repeated as a whole,
  and one of them stands for all from here on.
- Where an anchor has different surroundings, the next pass forms smaller families
  with a longer anchor. In the last pass the anchor is the window itself.

At first a row thus stands for some 70 bytes, copies of whole texts never reach
the second pass, and no pass gathers a group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmetrics.llm.near_duplicates import GOLDEN, mixed
from snapmetrics.llm.texts import bound_batches
from snapmetrics.plans.storage import fresh_location, write_parquet

WINDOW = 400
#: Bytes that each pass compares first; at least half a window, and the whole of it in the last pass.
DIGITS = (256, 376, WINDOW)
#: Window starts handled at once, so that memory stays bounded in a text of any length.
STARTS_AT_ONCE = 1 << 20
PLACE = np.uint64((1 << 22) - 1)
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    both = first * GOLDEN + second
    return (both ^ (both >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def run_hashes(data: np.ndarray, digit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``digit`` bytes and of the ``WINDOW`` bytes that start at each place."""
    hashes, size = BYTE_VALUES[data], 1
    while size < DIGITS[0]:
        hashes = combined(hashes[:-size], hashes[size:])
        size *= 2
    longer = lambda length: combined(hashes[:len(hashes) - (length - size)], hashes[length - size:])
    return longer(digit), longer(WINDOW)


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The lowest of each ``reach`` neighbouring values, by running minima within blocks."""
    n = len(values) - reach + 1
    blocks = np.full((-(-len(values) // reach) + 1) * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n])


def joined_texts(texts: pa.Array, ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, where each text starts, and the number of the text of each window to compare.

    That number is -1 where a window would not fit into its text or starts outside
    of the ranges asked for; null ranges ask for the whole text.
    """
    pieces = texts.cast(pa.binary()).to_pylist()
    starts = np.cumsum([0, *map(len, pieces)])
    text = np.full(starts[-1], -1, np.int32)
    for number, (start, end, asked) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), ranges.to_pylist())):
        for one in [{"low": 0, "high": end - start - WINDOW}] if asked is None else asked:
            text[start + one["low"]:max(start, start + one["high"] + 1)] = number
    return np.frombuffer(b"".join(pieces), np.uint8), starts, text


def families(data: np.ndarray, starts: np.ndarray, text: np.ndarray, digit: int) -> Iterator[dict[str, np.ndarray]]:
    """Families of windows: text, first and last start in it, hash of the anchor, and hash of all their bytes.

    Where several families at once agree in all bytes, only the first ``goes_on``
    and all are ``known`` to be repeated. That keeps text with a short period small.
    """
    for begin in range(0, len(data) - WINDOW + 1, STARTS_AT_ONCE):
        end = min(begin + STARTS_AT_ONCE, len(data) - WINDOW + 1)
        places = np.flatnonzero(text[begin:end] >= 0)
        if not len(places):
            continue
        anchors, windows = run_hashes(data[begin:end + WINDOW - 1], digit)
        ranked = (mixed(anchors) & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        anchor = (lowest_in_reach(ranked, WINDOW - digit + 1) & PLACE).astype(np.int64)[places]
        own = text[begin:end][places]
        new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(own) != 0) | (np.diff(places) != 1)])
        low, high, anchor, own = places[new], places[np.r_[new[1:], len(places)] - 1], anchor[new], own[new]
        shape = ((low - anchor + WINDOW) * (2 * WINDOW) + high - low).astype(np.uint64)
        whole = combined(combined(windows[low], windows[high]), shape)
        _, first, group, size = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        yield {"text": own, "low": low + begin - starts[own], "high": high + begin - starts[own],
               "anchor": anchors[anchor].view(np.int64), "whole": whole.view(np.int64),
               "known": size[group] > 1, "goes_on": first[group] == np.arange(len(new))}


def merged_ranges(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges with those that follow each other without a gap made one."""
    if not len(text):
        return text, low, high
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (low[1:] != high[:-1] + 1)])
    return text[new], low[new], high[np.r_[new[1:], len(text)] - 1]


def family_table(docs: DataFrame, digit: int) -> DataFrame:
    """Families in the ranges asked for and, with a null anchor, ranges of starts that are known to be repeated."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts, numbers = joined_texts(batch.column("text"), batch.column("ranges"))
            for found in families(data, starts, numbers, digit):
                on, known = found["goes_on"], found["known"]
                text, low, high = merged_ranges(*(found[c][known] for c in ("text", "low", "high")))
                where = pa.array(np.r_[found["text"][on], text])
                nothing = pa.nulls(len(text), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(where), batch.column("text_hash").take(where),
                    pa.array(np.r_[found["low"][on], low].astype(np.int32)), pa.array(np.r_[found["high"][on], high].astype(np.int32)),
                    pa.concat_arrays([pa.array(found["anchor"][on]), nothing]),
                    pa.concat_arrays([pa.array(found["whole"][on]), nothing])],
                    ["id", "text_hash", "low", "high", "anchor", "whole"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, text_hash bigint, low int, high int, anchor bigint, whole bigint")


KEY = ["id", "text_hash"]


def joined_by_key(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to one row per key of ``found``; null ids match each other."""
    right = found.withColumnsRenamed({c: f"found_{c}" for c in KEY})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_text_hash"))
    return docs.join(right, same, how).drop("found_id", "found_text_hash")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(id, text_hash, ranges): where windows start that occur twice or more, as an array of (low, high).

    What each pass finds is written first, so Spark knows its size and only
    shuffles the texts to it where it is too large to be broadcast.
    """
    write = lambda rows, name: write_parquet(rows, fresh_location(docs.sparkSession, f"suffixes-{name}"))
    per_text = lambda rows: rows.groupBy(*KEY).agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    places, repeated = (*KEY, "low", "high"), []
    asked = docs.withColumn("ranges", F.lit(None).cast("array<struct<low:int,high:int>>"))
    for digit in DIGITS:
        table = write(family_table(asked, digit), "families")
        twice = write(table.where("anchor IS NOT NULL").groupBy("anchor")
                      .agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
                      .where("n > 1").select("anchor", "differ"), "anchors")
        left = write(table.join(twice, "anchor"), "left")
        groups = write(left.groupBy("anchor", "whole").agg(
            F.count("*").alias("n"), F.max("differ").alias("differ"), F.min(F.struct(*places)).alias("one")), "groups")
        as_whole = left.join(groups.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
        repeated += [table.where("anchor IS NULL").select(*places), as_whole.select(*places)]
        if digit < WINDOW:
            asked = joined_by_key(docs, write(per_text(groups.where("differ").select("one.*")), "asked"), "inner")
    return write(per_text(reduce(DataFrame.unionByName, repeated)), "repeated")


def covered_spans(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes (start, end) that windows starting in ``ranges`` cover."""
    spans: list[list[int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high + WINDOW)
        else:
            spans.append([low, high + WINDOW])
    return [tuple(span) for span in spans]


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes`` of its text, removed ``spans`` (start, end in bytes) and the ``kept`` bytes.

    Each byte is removed that lies in a run of ``WINDOW`` bytes of its text which
    also starts anywhere else, in another text or in its own. All copies are
    removed. Texts are read as UTF-8 and null ones as empty. Ids may be null or
    repeated, and equal rows count as copies of each other; other columns of
    ``docs`` are not read. Hashes of 64 bits stand for equal bytes.
    """
    bound_batches()
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = own.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, all_spans, kept = [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
                spans = covered_spans(ranges)
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                sizes.append(len(text))
                all_spans.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 pa.array(all_spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    placed = joined_by_key(own, repeated_starts(own), "left")
    return placed.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")
