"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of runs of five words. Signatures (Ertl, "BagMinHash", KDD
2018) estimate the weighted Jaccard similarity of bags, so a phrase repeated
ten times counts ten times. Texts that agree in a whole band of their
signatures become candidates, candidates are verified on their exact bags, and
verified links are closed to groups. Equal texts are one node from the start,
and within a band texts are first compared with one pivot only, which joins
most of a large group at a cost in proportion to its size. Similar texts of a
band that are still apart are then found exactly, by what sets each text apart
from the common centre of its surroundings: in a large group of edited copies
that is little and rare, while what the texts share is much and found in all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from snapmetrics.llm.texts import row_key, small_side, text_function
from snapmetrics.operators.graph_algorithms import connected_components
from snapmetrics.plans.skew import join_by_output
from snapmetrics.plans.storage import fresh_location, reliable_checkpoint, write_parquet

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SHINGLE = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_list(text: str) -> list[str]:
    return text.lower().split()


def shingle_bag(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of five words and how often each occurs; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        runs = mixed(runs * GOLDEN + hashes[offset:offset + len(runs)])
    return np.unique(runs, return_counts=True)


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """BagMinHash: one row of ``size`` values per bag.

    The weights of a shingle, 1 to its count, are cut into the intervals (0,1],
    (1,2], (2,4], (4,8]... Each interval of each shingle has a Poisson process
    of points with a time, a weight and a register, the same in every text. A
    text keeps the earliest point per register among those at weights it
    reaches, so two texts agree in a register with a probability equal to their
    weighted Jaccard similarity. Points come in order of time, and a process
    ends once it is later than every register of its text.
    """
    counts = np.concatenate([c for _, c in bags] or [np.empty(0, np.int64)])
    shingles = np.concatenate([s for s, _ in bags] or [np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(bags)), [len(c) for _, c in bags])
    seeds, owners, reach, low = [], [], [], []
    floor = 0
    while (here := counts > floor).any():
        seeds.append(mixed(shingles[here] + np.array([floor + 1], np.uint64) * GOLDEN))
        owners.append(owner[here])
        reach.append(counts[here])
        low.append(np.full(here.sum(), floor))
        floor = max(1, 2 * floor)
    earliest = np.full(len(bags) * size, np.inf)
    if not seeds:
        return earliest.reshape(len(bags), size)
    seed, own, top, low = map(np.concatenate, (seeds, owners, reach, low))
    width = np.maximum(low, 1)
    time, step = np.zeros(len(seed)), 0
    while len(seed):
        step += 1
        draw = mixed(seed + np.array([step], np.uint64) * GOLDEN)
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0 ** -53)) / width
        place = mixed(draw)
        counted = low + 1 + ((place >> np.uint64(32)) % width.astype(np.uint64)).astype(np.int64) <= top
        register = own * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(earliest, register[counted], time[counted])
        if step < 8 or step % 8 == 0:
            going = time < earliest.reshape(-1, size).max(axis=1)[own]
            seed, own, top, low, width, time = (a[going] for a in (seed, own, top, low, width, time))
    return earliest.reshape(len(bags), size)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers."""
    bits = signatures.view(np.uint64).reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(1, bits.shape[1] + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for row in range(rows):
        keys = mixed(keys * GOLDEN + bits[:, :, row])
    return keys.view(np.int64)


def set_elements(bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The bag as a sorted set: the n-th occurrence of a shingle is an element of its own."""
    shingles, counts = bag
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort((mixed(np.repeat(shingles, counts) + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b))
    return both / max(1, len(a) + len(b) - both)


def signed_texts(texts: list[str], size: int, rows: int, at_once: int = 500) -> dict[str, list]:
    """A 64-bit hash of the word sequence, the bag as packed elements, and the band keys."""
    nodes, elements, bands = [], [], []
    for first in range(0, len(texts), at_once):
        lists = [word_list(text) for text in texts[first:first + at_once]]
        bags = [shingle_bag(words) for words in lists]
        nodes += [xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63) for words in lists]
        elements += [set_elements(bag).tobytes() for bag in bags]
        bands += list(band_keys(bag_signatures(bags, size), rows))
    return {"node": nodes, "elements": elements, "bands": bands}


@F.pandas_udf(DoubleType())
def bag_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    read = lambda packed: np.frombuffer(packed, np.uint32)
    return pd.Series([similarity(read(x), read(y)) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(ArrayType(IntegerType()))
def unpacked(elements: pd.Series) -> pd.Series:
    return elements.map(lambda packed: np.frombuffer(packed, np.int32))


@F.pandas_udf(StructType().add("apart", ArrayType(IntegerType())).add("inside", IntegerType()))
def set_apart(elements: pd.Series, centre: pd.Series) -> pd.DataFrame:
    """Elements that only one of text and centre has, and how many both have."""
    rows = []
    for packed, common in zip(elements, centre):
        text, common = np.frombuffer(packed, np.int32), np.asarray(common, np.int32)
        apart = np.setxor1d(text, common, assume_unique=True)
        rows.append((apart, (len(text) + len(common) - len(apart)) // 2))
    return pd.DataFrame(rows, columns=["apart", "inside"])


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct (a, b, crowded), a < b: each text b with the lowest text a of a band they share.

    Bands that hold the same group mostly agree on their lowest text. Pairs of a
    band that may hold a third text are flagged ``crowded``.
    """
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("high"), F.count("*").alias("size"))
              .where("a < high").select("band", "a", (F.col("size") > 2).alias("crowded")))
    return (members.join(shared, "band").where("node != a")
            .groupBy("a", F.col("node").alias("b")).agg(F.max("crowded").alias("crowded")))


def texts_apart(nodes: DataFrame, pairs: DataFrame, placed: DataFrame) -> DataFrame:
    """(node, cluster) of texts that share a crowded band with a text of another component.

    Texts that share such a band are in one cluster.
    """
    crowded = pairs.where("crowded").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    members = reliable_checkpoint(
        placed.join(crowded, "node", "left_semi").select("node", F.col("component").alias("team"))
        .join(nodes.select("node", "bands").dropDuplicates(["node"]), "node")
        .select("node", "team", F.explode("bands").alias("band")))
    mixed_bands = (members.groupBy("band").agg(F.min("team").alias("low"), F.max("team").alias("high"),
                                               F.min("node").alias("first"))
                   .where("low != high").select("band", "first"))
    links = reliable_checkpoint(members.join(mixed_bands, "band").where("node != first")
                                .select(F.col("first").alias("u"), F.col("node").alias("v")).distinct())
    if links.isEmpty():
        return links.select(F.col("u").alias("node"), F.col("v").alias("cluster"))
    return connected_components(links).select(F.col("id").alias("node"), F.col("component_id").alias("cluster"))


def places_in_clusters(texts: DataFrame, threshold: float) -> DataFrame:
    """(node, cluster, size, apart, inside, distance) for ``texts`` (node, cluster, elements).

    The centre of a cluster holds the elements that more than half of its texts
    have, so it is at most twice as large as an average text; it may be empty.
    ``distance`` is the number of elements in ``apart``, less the part of the
    differences that a similar text of this size may have. Two texts are as
    similar as ``threshold`` exactly if they share at least half the sum of
    their distances among the elements in ``apart``.
    """
    sizes = reliable_checkpoint(texts.groupBy("cluster").agg(F.count("*").alias("texts")))
    frequent = (texts.select("cluster", F.explode(unpacked("elements")).alias("element"))
                .groupBy("cluster", "element").agg(F.count("*").alias("n")).where("n > 1")
                .join(small_side(sizes), "cluster").where("2 * n > texts")
                .groupBy("cluster").agg(F.collect_list("element").alias("common")))
    centres = sizes.join(frequent, "cluster", "left").select(
        "cluster", F.coalesce("common", F.array().cast("array<int>")).alias("centre"))
    size = (F.length("elements") / 4).cast("int")
    return (join_by_output(texts, reliable_checkpoint(centres), "cluster", 10_000)
            .select("node", "cluster", size.alias("size"), set_apart("elements", "centre").alias("set"))
            .select("node", "cluster", "size", "set.*")
            .withColumn("distance", F.size("apart") - F.col("size") * ((1 - threshold) / (1 + threshold))))


def central_pairs(texts: DataFrame) -> DataFrame:
    """(a, b): the text nearest to the centre of its cluster with each that is similar whatever they share.

    Two texts whose distances add up to nothing or less are similar. Both are
    then also similar to the nearest text, so these pairs stand for all such pairs.
    """
    nearest = texts.groupBy("cluster").agg(F.min(F.struct("distance", "node")).alias("nearest"))
    return (texts.join(small_side(nearest), "cluster")
            .where((F.col("distance") + F.col("nearest.distance") <= 1e-6) & (F.col("node") != F.col("nearest.node")))
            .select(F.col("nearest.node").alias("a"), F.col("node").alias("b")))


def pairs_apart(texts: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Distinct (a, b) of texts of a cluster in different components, with all other similar pairs among them.

    Prefix filtering with positional pruning on what sets texts apart from their
    centre. Elements are ordered rarest first, and those of a single component
    are left out, as they cannot be shared. From the first element that two
    similar texts share, both must have enough elements left to reach the
    overlap they need. Pruning works on classes of texts with the same element,
    size, distance and number of elements left, before any texts are paired.
    """
    # The least overlap with any similar text; a millionth less, so that rounding never drops a pair.
    least = F.greatest(F.lit(1.0), threshold * F.col("size") - F.col("inside"),
                       F.col("distance") - F.col("size") * ((1 - threshold) / (1 + threshold) / threshold)) - 1e-6
    held = (texts.where(F.size("apart") >= least)
            .join(placed.select("node", F.col("component").alias("team")), "node")
            .select("node", "team", "distance", least.alias("least"), F.explode("apart").alias("element"), "cluster"))
    common = (held.groupBy("cluster", "element")
              .agg(F.count("*").alias("n"), F.min("team").alias("low"), F.max("team").alias("high"))
              .where("low != high").select("cluster", "element", "n"))
    ordered = (held.join(common, ["cluster", "element"]).groupBy("node", "team", "cluster", "distance", "least")
               .agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("shared")))
    prefix = reliable_checkpoint(
        ordered.select("node", "team", "cluster", "distance", "least", F.size("shared").alias("k"),
                       F.posexplode("shared").alias("at", "e"))
        .withColumn("left", F.col("k") - F.col("at")).where("left >= least")
        .select("node", "team", F.struct("cluster", "e.element", "distance", "left").alias("place")))
    classes = prefix.groupBy("place").agg(F.min("team").alias("low"), F.max("team").alias("high"))
    x, y = (classes.select("place.cluster", "place.element", F.col("place").alias(f"place_{end}"),
                           F.col("low").alias(f"low_{end}"), F.col("high").alias(f"high_{end}")) for end in "ab")
    together = F.col("place_a.distance") + F.col("place_b.distance")
    fitting = reliable_checkpoint(x.join(y, ["cluster", "element"]).where(
        (together > 0) & (F.least("place_a.left", "place_b.left") >= together / 2 - 1e-6)
        & (F.least("low_a", "low_b") != F.greatest("high_a", "high_b"))).select("place_a", "place_b"))
    ends = prefix.select(F.col("node").alias("a"), F.col("team").alias("team_a"), F.col("place").alias("place_a"))
    first = reliable_checkpoint(join_by_output(ends, fitting, "place_a")
                                .select("a", "team_a", F.col("place_b").alias("place")))
    return (join_by_output(first, prefix.select(F.col("node").alias("b"), F.col("team").alias("team_b"), "place"), "place")
            .where((F.col("a") < F.col("b")) & (F.col("team_a") != F.col("team_b"))).select("a", "b").distinct())


def joined_where_similar(placed: DataFrame, bags: DataFrame, asked: DataFrame, threshold: float) -> DataFrame:
    """``placed``, (node, component), with the components merged that a similar pair (a, b) of ``asked`` connects."""
    for end in "ab":
        asked = asked.join(placed.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}")), end)
    asked = asked.where(F.col("in_a") != F.col("in_b"))
    for end in "ab":
        asked = asked.join(bags.select(F.col("node").alias(end), F.col("elements").alias(f"bag_{end}")), end)
    # Written once, as the components read their links twice.
    links = reliable_checkpoint(asked.where(bag_similarity("bag_a", "bag_b") >= threshold)
                                .select(F.col("in_a").alias("u"), F.col("in_b").alias("v")))
    if links.isEmpty():
        return placed
    merged = connected_components(links).select(F.col("id").alias("component"), "component_id")
    return reliable_checkpoint(placed.join(merged, "component", "left").select(
        "node", F.coalesce("component_id", "component").alias("component")))


def similar_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, component): candidates joined wherever their bags overlap by at least ``threshold``.

    Pairs with the lowest text of a band are verified first, then pairs with the
    text nearest to the centre of a cluster. Both are few for each text and join
    most of every group. The exact join then only looks for links between texts
    that are still apart.
    """
    pairs = reliable_checkpoint(candidate_pairs(nodes))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    bags = reliable_checkpoint(nodes.select("node", "elements").join(small_side(ends), "node", "left_semi")
                               .dropDuplicates(["node"]))
    placed = joined_where_similar(bags.select("node", F.col("node").alias("component")), bags, pairs, threshold)
    apart = reliable_checkpoint(texts_apart(nodes, pairs, placed))
    if apart.isEmpty():
        return placed
    texts = reliable_checkpoint(places_in_clusters(apart.join(bags, "node"), threshold))
    placed = joined_where_similar(placed, bags, central_pairs(texts), threshold)
    return joined_where_similar(placed, bags, pairs_apart(texts, placed, threshold), threshold)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8, size: int = 128, rows: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, and ``kept``, the (id, text_hash) its group keeps.

    Groups are the connected components of texts with a similarity of at least
    ``threshold``; a group keeps its lowest id. Texts are compared without
    regard to case and white space. Texts without words, and null ones, are
    equal to each other, and hashes of 64 bits stand for equal words. A null id
    counts as the lowest id.
    """
    sign = text_function(lambda texts: signed_texts(texts, size, rows),
                         "node bigint, elements binary, bands array<bigint>")
    signed = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), sign(F.col(text_col)).alias("s"))
    nodes = write_parquet(signed.select(id_col, "text_hash", "s.*"), fresh_location(docs.sparkSession, "signatures"))
    groups = similar_groups(nodes, threshold)
    placed = nodes.select(id_col, "text_hash", "node").join(groups, "node", "left").select(
        id_col, "text_hash", F.coalesce("component", "node").alias("component"))
    kept = placed.groupBy("component").agg(F.min(F.struct(F.col(id_col).alias("id"), "text_hash")).alias("kept"))
    return placed.join(kept, "component").select(id_col, "text_hash", "kept")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    kept = reliable_checkpoint(
        groups.where(F.struct(F.col(id_col).alias("id"), "text_hash") == F.col("kept"))
        .groupBy(F.col("kept").alias("kept_key")).agg(F.count("*").alias("copies")))
    own_key = row_key(docs[id_col], docs[text_col])

    def chosen(keys: DataFrame) -> DataFrame:
        keys = small_side(keys)
        return docs.join(keys, own_key == keys["kept_key"], "left_semi")

    repeated = kept.where("copies > 1")
    once = chosen(kept.where("copies = 1"))
    # Only rows that repeat both id and text have to be told apart by a shuffle.
    return once if repeated.isEmpty() else once.unionByName(chosen(repeated).dropDuplicates([id_col, text_col]))
