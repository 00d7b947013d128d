"""Benchmark text in training documents, found with a positional inverted index.

The index stores where each benchmark word stands in the documents. A passage
of an item that occurs in a document has all its words there at one common
offset, so postings, moved back by the word's place in the item, agree. Lists
are intersected from the rarest words of each passage on; the few places left
are compared word by word. Only built-in functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmetrics.llm.patterns import match_spans
from snapmetrics.llm.texts import row_key, small_side
from snapmetrics.plans.storage import fresh_location, reliable_checkpoint, write_parquet

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def item_table(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct items with at least one word: ``item`` (a key), ``item_id`` as text, ``terms``."""
    return (items.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("terms"))
            .where(F.size("terms") > 0).distinct()
            .select(F.xxhash64("item_id", "terms").alias("item"), "item_id", "terms"))


@dataclass(frozen=True)
class PositionalIndex:
    """``postings`` (doc, position, term) and ``docs`` (doc, n_words), one row per document row.

    ``doc`` is the document's id with a hash of its text, so rows that share an
    id but not a text stay apart and a null id is an id like any other.
    """

    postings: DataFrame
    docs: DataFrame


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PositionalIndex:
    """Write the postings of ``terms`` (a column ``term``) over all whole documents to a new table.

    The last word of each document is stored whatever it is: it tells the
    number of words without reading the text again.
    """
    placed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("doc"), words(F.col(text_col)).alias("w")).select(
        "doc", F.size("w").alias("n_words"), F.posexplode_outer("w").alias("position", "word"))
    known = small_side(terms.select(F.col("term").alias("word"), F.col("term")).distinct())
    last = F.col("position").isNull() | (F.col("position") == F.col("n_words") - 1)
    stored = placed.join(known, "word", "left").where(F.col("term").isNotNull() | last).select(
        "doc", "position", "term", F.when(last, F.col("n_words")).alias("n_words"))
    table = write_parquet(stored, fresh_location(docs.sparkSession, "postings"))
    return PositionalIndex(table.where("term IS NOT NULL").select("doc", "position", "term"),
                           table.where("n_words IS NOT NULL").select("doc", "n_words"))


def rare_places(items: DataFrame, index: PositionalIndex, window: int, rarest: int = 2) -> DataFrame:
    """(item, place, term): the ``rarest`` rarest words of every window of every item."""
    counts = index.postings.groupBy("term").agg(F.count("*").alias("n"))
    placed = (items.select("item", F.posexplode("terms").alias("place", "term")).join(counts, "term", "left")
              .groupBy("item").agg(F.sort_array(F.collect_list(F.struct(
                  "place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    rare = F.flatten(F.transform(starts, lambda at: F.slice(F.sort_array(F.transform(
        F.slice("all", at, window), lambda t: F.struct(t["n"], t["place"], t["term"]))), 1, rarest)))
    return placed.select("item", F.explode(F.array_distinct(rare)).alias("r")).select("item", "r.place", "r.term")


def aligned_places(index: PositionalIndex, rare: DataFrame) -> DataFrame:
    """(doc, item, shift) where at least two rare words of an item stand at the same offset.

    Items of one word need only that. The smallest and largest place differ as
    soon as two words agree, which sums up before the shuffle.
    """
    single = rare.groupBy("item").agg(F.count("*").alias("n_rare"))
    lists = small_side(rare.join(single, "item"))
    return (index.postings.join(lists, "term")
            .groupBy("doc", "item", (F.col("position") - F.col("place")).alias("shift"))
            .agg(F.min("place").alias("a"), F.max("place").alias("b"), F.first("n_rare").alias("n_rare"))
            .where("a < b OR n_rare = 1").select("doc", "item", "shift"))


def phrase_matches(docs: DataFrame, items: DataFrame, index: PositionalIndex, window: int = 13,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, item, item_id, start, end): maximal runs of words shared by a document and an item.

    A run has at least ``window`` words, or all words of a shorter item.
    ``start`` and ``end`` count the document's words, the end exclusive.
    """
    places = write_parquet(aligned_places(index, rare_places(items, index, window)),
                           fresh_location(docs.sparkSession, "aligned"))
    texts = (docs.select(row_key(F.col(id_col), F.col(text_col)).alias("doc"), F.col(text_col).alias("text"))
             .join(small_side(places.select("doc").distinct()), "doc", "left_semi").dropDuplicates(["doc"]))
    pairs = (texts.withColumn("w", words(F.col("text"))).drop("text").join(places, "doc")
             .join(small_side(items), "item"))
    same = F.array_join(F.transform("terms", lambda term, i: F.when(
        F.get(F.col("w"), F.col("shift") + i) == term, "1").otherwise("0")), "")
    runs = F.when(F.size("terms") >= window, match_spans(F.col("same"), "1{%d,}" % window)).otherwise(
        match_spans(F.col("same"), "^1+$"))
    return (pairs.select("doc", "item", "item_id", "shift", F.size("terms").alias("size"), same.alias("same"), "terms")
            .select("doc", "item", "item_id", "shift", F.explode(runs).alias("run"))
            .select("doc", "item", "item_id", (F.col("shift") + F.col("run.start")).alias("start"),
                    (F.col("shift") + F.col("run.end")).alias("end")))


def proximity_matches(index: PositionalIndex, items: DataFrame, within: int = 50, share: float = 0.8,
                      window: int = 13) -> DataFrame:
    """(doc, item, near, n_terms): items whose rare words mostly stand close together in any order.

    ``near`` is the document position, in steps of ``within`` words, from which
    a stretch of twice that length holds at least ``share`` of the item's rare
    words. This finds passages that were reordered or lightly edited.
    """
    rare = rare_places(items, index, window).select("item", "term").distinct()
    sizes = rare.groupBy("item").agg(F.count("*").alias("size"))
    step = F.floor(F.col("position") / within)
    return (index.postings.join(small_side(rare.join(sizes, "item")), "term")
            .select("doc", "item", "term", "size", F.explode(F.array(step - 1, step)).alias("step"))
            .distinct().groupBy("doc", "item", "step").agg(F.count("*").alias("n_terms"), F.first("size").alias("size"))
            .where(F.col("n_terms") >= F.col("size") * share)
            .select("doc", "item", (F.col("step") * within).alias("near"), "n_terms"))


def covered_words(spans: Column) -> Column:
    """Number of positions in the union of an array of (start, end) spans."""
    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(a["to"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(a["to"], s["end"]).alias("to")))["n"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  one_in: int = 20) -> DataFrame:
    """One row per document row: ``doc`` (its key), ``n_words``, ``n_hit``, ``n_items``, ``items``, ``contaminated``.

    ``n_hit`` counts the words inside a passage shared with the benchmark, and
    ``items`` lists the matching item ids in order. ``n_items`` is their number: an id
    with several texts counts once, and items without an id hit but are not counted. A document is contaminated
    if at least one in ``one_in`` of its words is hit. A null or empty text has no
    words and no hits; an empty benchmark hits none.
    """
    items = item_table(benchmark, item_id_col, item_text_col)
    index = build_index(docs, items.select(F.explode("terms").alias("term")), id_col, text_col)
    hits = (phrase_matches(docs, items, index, window, id_col, text_col)
            .groupBy("doc").agg(covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
                                F.sort_array(F.collect_set("item_id")).alias("items")))
    zero, none = F.lit(0), F.array().cast("array<string>")
    return index.docs.join(hits, "doc", "left").select(
        "doc", F.col("n_words").cast("long"), F.coalesce("n_hit", zero).cast("long").alias("n_hit"),
        F.coalesce(F.array_size("items"), zero).cast("long").alias("n_items"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.col("n_hit") * one_in >= F.col("n_words"), F.lit(False)).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """``docs`` without its contaminated rows, all columns unchanged."""
    found = contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    dropped = small_side(reliable_checkpoint(
        found.where("contaminated").select(F.col("doc").alias("dropped_key")).distinct()))
    return docs.join(dropped, row_key(docs[id_col], docs[text_col]) == dropped["dropped_key"], "left_anti")
