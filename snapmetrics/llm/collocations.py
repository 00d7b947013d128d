"""Phrases whose words occur together far more often than apart, counted on FM-indexes of word ids.

The corpus is cut into shards. Each shard is stored as the Burrows-Wheeler
transform (BWT) of its word ids, from which the number of occurrences of any
phrase can be read. Sorted by what follows them, the occurrences of a phrase are
an interval of the index. Extending all phrases of one length by the word before
them takes one pass over the transform, and as the interval of the longer phrase
lies within that of its own beginning, both neighbours of a phrase are known:
what it is without its first word, and what it is without its last.

Lengths are done one after the other. The counts of all shards are summed, and a
phrase is only extended where both of its shorter parts are frequent in the
whole corpus, so every frequent phrase is counted exactly, however its
occurrences are spread.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from snapmetrics.llm.near_duplicates import GOLDEN, mixed
from snapmetrics.llm.texts import bound_batches
from snapmetrics.plans.storage import fresh_location, reliable_checkpoint, write_parquet

#: Words of a shard, and frequent phrases a task holds at once; both bound memory and change no result.
SHARD_WORDS, PHRASES_AT_ONCE = 2_000_000, 4_000_000
#: A-Z become a-z, every character that ends a piece a full stop, and a tab a space.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"." * 9 + b" ")


def words_and_stops(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop after each piece of it."""
    return text.translate(PLAIN).replace(b".", b" . ").split() + [b"."]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    return new


def suffix_order(ids: np.ndarray) -> np.ndarray:
    """Places in the order of what follows them, by prefix doubling; each 0 in ``ids`` is a symbol of its own.

    As no phrase crosses a stop, sorting ends once pieces have been told apart.
    """
    n, stops = len(ids), np.flatnonzero(ids == 0)
    rank = ids.astype(np.int64) + len(stops)
    rank[stops] = np.arange(len(stops))
    order, size = np.argsort(rank, kind="stable").astype(np.int32), 1
    while True:
        new = changes(rank[order])
        if new.all():
            return order
        rank[order] = np.cumsum(new)
        key = rank * (n + 1)
        key[:n - size] += rank[size:]
        rank, size = key, 2 * size
        # Only groups of several places have to be sorted on.
        open_slots = np.flatnonzero(~(new & np.r_[new[1:], True])).astype(np.int32)
        places = order[open_slots]
        order[open_slots] = places[np.argsort(rank[places], kind="stable")]


def burrows_wheeler(ids: np.ndarray) -> np.ndarray:
    """The word before each place, in the order of what follows; 0 where a piece begins."""
    return np.r_[np.int32(0), ids][suffix_order(ids)].astype(np.int32)


def index_shards(docs: DataFrame) -> DataFrame:
    """One row per shard of (lang, text): its transform, and its words in the order of their ids, from 1."""
    word = pa.struct([("lang", pa.string()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh():
            number = count(1)
            return defaultdict(lambda: defaultdict(number.__next__)), []

        def finished(vocabulary: dict, parts: list[np.ndarray]) -> pa.RecordBatch:
            ids = np.concatenate(parts)
            found = sorted((i, lang, w) for lang, known in vocabulary.items() for w, i in known.items() if i)
            langs, words = [lang for _, lang, _ in found], [w for _, _, w in found]
            keys = np.array([xxhash.xxh3_64_intdigest(lang.encode() + b" " + w) for lang, w in zip(langs, words)], np.uint64)
            table = pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(keys.view(np.int64)),
                 pa.array(np.bincount(ids, minlength=len(words) + 1)[1:])], fields=list(word))
            return pa.RecordBatch.from_arrays(
                [pa.array([burrows_wheeler(ids).tobytes()], pa.binary()), pa.ListArray.from_arrays([0, len(words)], table)],
                ["transform", "words"])

        (vocabulary, parts), size = fresh(), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                known = vocabulary[lang]
                known[b"."] = 0
                tokens = words_and_stops(text)
                parts.append(np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens)))
                size += len(tokens)
                if size >= SHARD_WORDS:
                    yield finished(vocabulary, parts)
                    (vocabulary, parts), size = fresh(), 0
        if parts:
            yield finished(vocabulary, parts)

    return docs.mapInArrow(shards, "transform binary, words array<struct<lang:string,word:string,key:bigint,n:bigint>>")


def phrase_key(head: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Key of a phrase from those of its first word and of the phrase without it."""
    return mixed(head * GOLDEN + rest)


@F.pandas_udf(LongType())
def phrase_keys(head: pd.Series, rest: pd.Series) -> pd.Series:
    return pd.Series(phrase_key(head.to_numpy().view(np.uint64), rest.to_numpy().view(np.uint64)).view(np.int64))


def places_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted array ``known``, -1 if it is not there."""
    if not len(known):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place, -1)


def phrase_counts(transform: np.ndarray, word_keys: np.ndarray, size: int, begins: np.ndarray,
                  ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Phrases of ``size`` words in a shard with their counts.

    Only those whose first ``size`` - 1 words are in ``begins`` and whose last are
    in ``ends``. The two places there identify a phrase in a number of 64 bits.
    """
    stops = int(np.count_nonzero(transform == 0))
    # A shard has fewer words than 32 bits can count; half the size of numpy's places saves much memory.
    before = np.argsort(transform, kind="stable")[stops:].astype(np.int32)
    first_word = transform[before]
    # Suffixes that begin with a stop come first; then those with a word, in the order of ``before``.
    group = np.full(len(transform), -1, np.int32)
    group[stops:] = first_word - 1
    keys = word_keys
    for _ in range(size - 1):
        rest = group[before]
        whole = np.flatnonzero(rest >= 0).astype(np.int32)
        rest, first = rest[whole], first_word[whole]
        new = np.flatnonzero(changes(first, rest))
        counts = np.diff(np.r_[new, len(whole)])
        heads, rests = word_keys[first[new] - 1], keys[rest[new]]
        begin = keys[group[stops + whole[new]]]
        group.fill(-1)
        group[stops + whole] = np.repeat(np.arange(len(new), dtype=np.int32), counts)
        keys = phrase_key(heads, rests)
    begin, end = places_in(begins, begin), places_in(ends, rests)
    wanted = (begin >= 0) & (end >= 0)
    return (begin[wanted] << 32) | end[wanted], counts[wanted]


def extended_phrases(shards: DataFrame, shorter: DataFrame, size: int, least: int) -> DataFrame:
    """(begin, end, f): phrases of ``size`` words found ``least`` times or more in all shards.

    ``shorter`` holds the keys of the frequent phrases with a word less, and
    ``begin`` and ``end`` are those of a phrase without its last and its first word.
    The keys are handed to the tasks in slices of bounded size, every slice of
    beginnings with every slice of ends, so that a phrase is shuffled as two places
    in them rather than as its words.
    """
    context, n = shards.sparkSession.sparkContext, shorter.count()
    slices = max(1, -(-n // PHRASES_AT_ONCE))

    def share(i: int):
        rows = shorter.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == i).select("key").toArrow()
        return context.broadcast(np.sort(rows["key"].to_numpy().view(np.uint64)))

    def counted(begins, ends) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for transform, keys in zip(batch.column("transform"), batch.column("keys")):
                    phrases, counts = phrase_counts(
                        np.frombuffer(transform.as_buffer(), np.int32), keys.values.to_numpy().view(np.uint64),
                        size, begins.value, ends.value)
                    yield pa.RecordBatch.from_arrays([pa.array(phrases), pa.array(counts.astype(np.int64))], ["phrase", "f"])

        def key_in(known) -> Callable:
            return F.pandas_udf(lambda place: pd.Series(known.value[place.to_numpy()].view(np.int64)), LongType())

        found = (shards.select("transform", F.col("words.key").alias("keys")).mapInArrow(rows, "phrase bigint, f bigint")
                 .groupBy("phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
        return found.select(key_in(begins)(F.shiftright("phrase", 32)).alias("begin"),
                            key_in(ends)(F.col("phrase").bitwiseAND((1 << 32) - 1)).alias("end"), "f")

    parts = [share(i) for i in range(slices)]
    return reduce(DataFrame.unionByName, [counted(begins, ends) for begins in parts for ends in parts])


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found ``least`` times or more in a language, and words per language.

    ``docs`` has the columns lang and text, without nulls. Returns (lang, words, f) and (lang, n).
    """
    bound_batches()
    shards = write_parquet(index_shards(docs), fresh_location(docs.sparkSession, "word-index"))
    words = reliable_checkpoint(shards.select(F.explode("words").alias("w")).select("w.*")
                                .groupBy("lang", "word", "key").agg(F.sum("n").alias("f")))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= least)
    lengths = [reliable_checkpoint(words.select("lang", "key", F.col("key").alias("head"), F.array("word").alias("words"), "f"))]
    for size in range(2, longest + 1):
        begins = lengths[-1].select(F.col("key").alias("begin"), "lang", "head", F.col("words").alias("first_words"))
        ends = lengths[-1].select(F.col("key").alias("end"), F.slice("words", -1, 1).alias("last_word"))
        found = extended_phrases(shards, lengths[-1], size, least).join(begins, "begin").join(ends, "end")
        lengths.append(reliable_checkpoint(found.select(
            "lang", phrase_keys("head", "end").alias("key"), "head", F.concat("first_words", "last_word").alias("words"), "f")))
    return reduce(DataFrame.unionByName, lengths).select("lang", "words", "f"), totals


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 5, least: int = 100,
                 most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``least``
    times or more (a). Cut in two parts that occur l and r times, it scores
    floor(1000 a n / (l r)), n being all words of its language; the lowest-scoring
    cut counts, the first of equal ones. A phrase that only occurs within a longer
    one is left out. A null language is read as ``und``; null texts have no words.
    Of equal scores the more frequent phrase comes first, then the order of bytes.
    Other columns of ``docs`` are not read.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted, totals = frequent_phrases(texts, longest, least)
    phrases = counted.where(F.size("words") > 1)
    # Every phrase that contains another has a part with one word more than that, at least as frequent.
    inside = (phrases.select("lang", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"),
                                                       F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "f")
              .groupBy("lang", "words").agg(F.max("f").alias("within")))
    free = (phrases.join(inside, ["lang", "words"], "left").where("within IS NULL OR within < f")
            .select("lang", "words", F.col("f").alias("a")))
    cuts = free.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    part = lambda name: counted.select("lang", F.col("words").alias(f"{name}_words"), F.col("f").alias(name))
    cuts = (cuts.withColumn("l_words", F.expr("slice(words, 1, k)"))
            .withColumn("r_words", F.expr("slice(words, k + 1, size(words) - k)"))
            .join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]).join(totals, "lang"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", wide("a") * wide("n") * F.lit(1000), wide("l") * wide("r"))
    scored = (cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
