"""Spelling variants of a corpus's words, found on a trie that is joined level by level.

Words are near if one inserted, deleted or replaced letter turns one into the
other. All words form a trie, stored as a table of nodes with the letters that
follow them. States (word, position, node, edits) walk down that table: one
join a level tells which letters follow a state's node, and a state goes on
where its own next letter follows, or where one edit makes it follow. States
that reach the end of a word after one edit are near words.

An edit near the beginning would send every word into most of the trie. So an
edit in the first half is looked for on a trie of the words written backwards,
and each word starts in the middle, on a node that it shares with few others.
Every pair is found once: a letter is only replaced by a later one, letters are
only deleted, and of equal neighbouring letters just one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from snapmetrics.llm.texts import bound_batches
from snapmetrics.plans.storage import reliable_checkpoint

LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Each level of the trie costs a join, so longer words are compared by :func:`near_long_words`.
LONGEST = 48
#: Distinct words that a task counts before it hands their counts on.
WORDS_AT_ONCE = 500_000


def corpus_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 6,
                 least_count: int = 5, typo_every: int = 199) -> DataFrame:
    """(word, n): runs of Latin letters with at least ``least_letters``, found ``least_count`` times or more.

    A-Z are read as a-z. In about one of ``typo_every`` runs, chosen by a
    checksum of document id and run, one letter is taken as missing, which gives
    a corpus of known words known misspellings; 0 leaves all runs as they are.
    """
    bound_batches()
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                for run, n in Counter(runs.findall(text.translate(LOWER_ASCII))).items():
                    check = zlib.crc32(f"{doc}:{run}".encode())
                    # What is left may be another run of the text: it is counted as it is, not shortened again.
                    if typo_every and check % typo_every == 0:
                        gap = check % len(run)
                        run = run[:gap] + run[gap + 1:]
                    found[run] += n
            if len(found) > WORDS_AT_ONCE:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc"), F.col(text_col).alias("text"))
    return (texts.where("text IS NOT NULL").mapInPandas(count, "word string, n long")
            .where(F.char_length("word") >= least_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def trie_nodes(spelled: DataFrame) -> DataFrame:
    """(depth, node, letters): the letters that follow each node; an empty one where a word ends.

    ``letters`` is at most as long as the alphabet. Nodes above the middle of
    all words below them are never visited and left out.
    """
    return (spelled.select("way", "written", F.explode(F.sequence(F.col("start") - 1, F.char_length("written"))).alias("depth"))
            .groupBy("depth", F.concat("way", F.expr("left(written, depth)")).alias("node"))
            .agg(F.collect_set(F.expr("substr(written, depth + 1, 1)")).alias("letters")))


def one_level_down(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """States after their next letter, with or without an edit; ``at`` is past the end for words found."""
    # Of equal neighbouring letters, the last one of the word as usually written is deleted.
    moves = F.expr("""
        CASE WHEN edits = 1 THEN
            IF(array_contains(letters, next), array(struct(at + 1 AS at, concat(node, next) AS node, 1 AS edits)), array())
        WHEN next = '' THEN array()
        ELSE concat(
            array(struct(at + 1 AS at, concat(node, next) AS node, 0 AS edits)),
            transform(filter(letters, c -> c > next), c -> struct(at + 1 AS at, concat(node, c) AS node, 1 AS edits)),
            IF(next != IF(way = '>', after, before) AND array_contains(letters, after),
               array(struct(at + 2 AS at, concat(node, after) AS node, 1 AS edits)), array()))
        END""")
    letter = lambda place: F.expr(f"substr(written, {place}, 1)")
    return (states.join(nodes.select("node", "letters"), "node")
            .select("way", "written", "at", "node", "edits", "letters", letter("at + 1").alias("next"),
                    letter("at + 2").alias("after"), F.when(F.col("at") > 0, letter("at")).otherwise("").alias("before"))
            .select("way", "written", F.explode(moves).alias("s")).select("way", "written", "s.*"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once, as (a, b)."""
    size = F.char_length("word")
    short = words.where(size <= LONGEST)
    spelled = reliable_checkpoint(
        short.select(F.lit(">").alias("way"), F.col("word").alias("written"), F.floor(size / 2).cast("int").alias("start"))
        .unionByName(short.select(F.lit("<").alias("way"), F.reverse("word").alias("written"),
                                  F.ceil(size / 2).cast("int").alias("start"))))
    nodes = reliable_checkpoint(trie_nodes(spelled))
    first, last = spelled.agg(F.min("start"), F.max(F.char_length("written"))).first()
    pairs = near_long_words(words.where(size >= LONGEST))
    if first is None:
        return pairs
    states = None
    for depth in range(first, last + 1):
        begun = spelled.where(F.col("start") == depth).select(
            "way", "written", F.col("start").alias("at"), F.concat("way", F.expr("left(written, start)")).alias("node"),
            F.lit(0).alias("edits"))
        states = begun if states is None else states.unionByName(begun)
        states = reliable_checkpoint(one_level_down(states, nodes.where(F.col("depth") == depth)))
        ended = F.col("at") > F.char_length("written")
        read = lambda written: F.when(F.col("way") == ">", written).otherwise(F.reverse(written))
        pairs = pairs.unionByName(states.where(ended).select(
            read(F.col("written")).alias("a"), read(F.expr("substr(node, 2)")).alias("b")))
        states = states.where(~ended)
    return pairs


@F.pandas_udf(ArrayType(StructType().add("at", IntegerType()).add("rest", BinaryType())))
def letters_left_out(words: pd.Series) -> pd.Series:
    """For each letter of a word, a digest of what is left without it: two polynomial hashes in linear time."""
    def forms(word: str) -> list[dict]:
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).tolist()
        digests = []
        for base, prime in ((0x1F3D5B79A6C, (1 << 61) - 1), (0x2545F4914F6, (1 << 61) - 31)):
            ahead, power, suffix = 0, 1, [0]
            for code in reversed(codes):
                suffix.append((suffix[-1] + code * power) % prime)
                power = power * base % prime
            values, power, suffix = [], pow(base, max(len(codes) - 2, 0), prime), suffix[::-1]
            inverse = pow(base, -1, prime)
            for at, code in enumerate(codes):
                values.append((ahead + suffix[at + 1]) % prime)
                ahead, power = (ahead + code * power) % prime, power * inverse % prime
            digests.append(values)
        return [{"at": at, "rest": b"%x.%x" % pair} for at, pair in enumerate(zip(*digests))]
    return words.map(forms)


def near_long_words(words: DataFrame) -> DataFrame:
    """Near pairs (a, b) whose longer word has more than ``LONGEST`` letters.

    Words that differ in one letter agree without it, at the same place. To find
    a word that lacks a letter, an extra one is put at its end and left out again.
    """
    size = F.char_length("word")
    forms = words.where(size > LONGEST).select("word", size.alias("size"), F.explode(letters_left_out("word")).alias("f"))
    forms = reliable_checkpoint(forms.select("word", "size", "f.at", "f.rest"))
    same = forms.select(F.col("word").alias("a"), "size", "at", "rest").join(
        forms.select(F.col("word").alias("b"), "size", "at", "rest"), ["size", "at", "rest"]).where("a < b").select("a", "b")
    whole = words.select(F.col("word").alias("b"), (size + 1).alias("size"),
                         letters_left_out(F.concat("word", F.lit("x"))).alias("f"))
    whole = whole.select("b", "size", F.expr("f[size - 1].rest").alias("rest"))
    return same.unionByName(forms.select(F.col("word").alias("a"), "size", "rest").join(whole, ["size", "rest"])
                            .select("a", "b").distinct())


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Every word with the spelling it is a variant of: word, form, root, n, n_near, form_n.

    ``words`` holds distinct words and their counts n. ``form`` is the near word
    with the greatest count (of equal ones the first in code-point order), if it
    is at least ``times`` as frequent, and ``root`` the end of the chain of forms.
    """
    pairs = reliable_checkpoint(near_words(words))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
            .groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "b")).alias("best")))
    is_form = -F.col("best.minus") >= times * F.col("n")
    found = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.b")).alias("form"), F.when(is_form, -F.col("best.minus")).alias("form_n")))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each pass doubles the steps taken; counts grow along a chain, so chains are short.
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reliable_checkpoint(roots.join(ahead, "root", "left").select("word", "root", "further"))
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
