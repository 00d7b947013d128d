"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that byte-pair
encoding produces. It starts with one state and an arc for every byte. Each
merge ``u v -> w``, taken in order, adds a gadget: an arc labelled ``w`` along
every path that reads ``u`` then ``v``, and the removal of ``v`` after ``u``.
A state is named by the token that leads to it, and what a later gadget has
removed from it is inherited along the halves of that token, so one table entry
per merge describes all states; whether an arc is present is worked out the
first time it is needed and then kept in a transition table.

Exactly one accepted path spells a given word. Encoding follows the
transitions that fit the word's bytes; decoding writes out the arc labels.
"""

from __future__ import annotations

import json
import re
import struct
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm.texts import measure_texts, text_function

#: The published split pattern of the byte-level vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_names() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character; this maps them back."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Automaton:
    """States, arcs and removals. Texts inside it are bytes written as Latin-1 characters.

    Every Python worker holds a copy, so tables are arrays by token, and a pair
    of tokens is one number: the first shifted by 32 bits, plus the second.
    """

    labels: list[bytes]
    #: Every token an arc carries, and -1 for each text that only begins one.
    prefixes: dict[str, int]
    removed: dict[int, int] = field(default_factory=dict)
    transitions: dict[int, bool] = field(default_factory=dict)
    specials: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.left, self.right, self.born = (array("i", [-1]) * len(self.labels) for _ in range(3))

    def add_gadget(self, left: int, right: int, merged: int, step: int) -> None:
        self.removed[left << 32 | right] = step
        self.left[merged], self.right[merged], self.born[merged] = left, right, step

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can follow the token that led to ``state``.

        Undoes the merges inside both tokens, newest first. The arc is gone if
        at some step the two neighbours at the border were themselves merged.
        Of equal merges the left one comes first, hence the extra one.
        """
        key = state << 32 | token
        known = self.transitions.get(key)
        if known is not None:
            return known
        born, before, present = self.born, len(self.removed) + 1, True
        while True:
            step = self.removed.get(state << 32 | token)
            if step is not None and step < before:
                present = False
                break
            left_born, right_born = born[state], born[token]
            if left_born < 0 and right_born < 0:
                break
            if left_born > right_born:
                before, state = left_born, self.right[state]
            else:
                before, token = right_born + 1, self.left[token]
        if len(self.transitions) >= 150_000:
            self.transitions.clear()
        self.transitions[key] = present
        return present

    def fitting(self, word: str, start: int) -> list[tuple[int, int]]:
        """Tokens that match ``word`` from ``start``, as (end, token), shortest first."""
        get, found = self.prefixes.get, []
        for end in range(start + 1, len(word) + 1):
            token = get(word[start:end])
            if token is None:
                break
            if token >= 0:
                found.append((end, token))
        return found

    def encode_word(self, word: str) -> list[int]:
        """The labels of the one accepted path that spells ``word``.

        Tries long tokens first. Each position is reached by one accepted path
        only, so a position that led nowhere is never entered again.
        """
        whole = self.prefixes.get(word, -1)
        if whole >= 0:
            return [whole]
        size, dead, path = len(word), set(), []
        options = [self.fitting(word, 0)]
        while True:
            while options[-1]:
                end, token = options[-1].pop()
                if end not in dead and (not path or self.has_arc(path[-1][1], token)):
                    path.append((end, token))
                    if end == size:
                        return [token for _, token in path]
                    options.append(self.fitting(word, end))
                    break
            else:
                options.pop()
                dead.add(path.pop()[0])


def compile_automaton(definition: dict) -> Automaton:
    """Build the automaton from a parsed byte-level ``tokenizer.json``.

    A merged token that byte-pair encoding itself can never produce gets no
    arc, so every arc label also encodes to itself.
    """
    names = byte_names()
    plain = lambda token: "".join(chr(names[c]) for c in token)
    vocabulary = definition["model"]["vocab"]
    labels = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in definition["added_tokens"])]))
    for token, number in vocabulary.items():
        labels[number] = plain(token).encode("latin-1")
    arcs = {chr(b): vocabulary[c] for c, b in names.items() if c in vocabulary}
    automaton = Automaton(labels, arcs)
    for step, merge in enumerate(definition["model"]["merges"]):
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        u, v, w = vocabulary[left], vocabulary[right], vocabulary[left + right]
        if automaton.born[w] >= 0:
            raise ValueError(f"two merges make the token {left + right!r}")
        reachable = arcs.get(plain(left)) == u and arcs.get(plain(right)) == v \
            and automaton.has_arc(u, v)
        automaton.add_gadget(u, v, w, step)
        automaton.transitions.pop(u << 32 | v, None)
        if reachable:
            arcs[plain(left + right)] = w
    automaton.transitions.clear()
    for token in list(arcs):
        for end in range(1, len(token)):
            arcs.setdefault(token[:end], -1)
    for token in definition["added_tokens"]:
        automaton.specials[token["content"]] = token["id"]
        labels[token["id"]] = token["content"].encode()
    return automaton


class PackedWords(dict):
    """Encoded words as little-endian 32-bit ids, kept up to a bound of entries.

    A full table becomes the old one; words still in use move on from there.
    """

    def __init__(self, automaton: Automaton, most: int = 80_000) -> None:
        super().__init__()
        self.automaton, self.most, self.old = automaton, most, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        packed = self.old.get(word)
        if packed is None:
            ids = self.automaton.encode_word(word.encode().decode("latin-1"))
            packed = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed


def encode_text(text: str, words: PackedWords, split, special) -> bytes:
    """Packed token ids of a text; special tokens written out in it get their own id."""
    pack = words.__getitem__
    if special is None or not special.search(text):
        return b"".join(map(pack, split(text)))
    specials = words.automaton.specials
    return b"".join(np.array([specials[part]], "<u4").tobytes() if part in specials
                    else b"".join(map(pack, split(part))) for part in special.split(text))


def load_automaton(path: str) -> Automaton:
    """Read a byte-level ``tokenizer.json`` on the driver."""
    with open(path, encoding="utf-8") as file:
        return compile_automaton(json.load(file))


def text_encoder(shared) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to packed ids that builds its tables on first use in a worker."""
    state: dict = {}

    def encode(texts: list[str]) -> list[bytes]:
        if not state:
            specials = shared.value.specials
            longest_first = sorted(specials, key=len, reverse=True)
            state.update(words=PackedWords(shared.value), split=regex.compile(SPLIT).findall,
                         special=re.compile(f"({'|'.join(map(re.escape, longest_first))})")
                         if specials else None)
        return [encode_text(text, **state) for text in texts]

    return encode


def decode_ids(packed: bytes, labels: list[bytes]) -> str:
    return b"".join(map(labels.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def token_encoder(spark: SparkSession, automaton: Automaton):
    """Column function from text to ``ids`` (packed little-endian 32-bit) and ``n_tokens``.

    Packed ids are what training shards store: ``numpy.frombuffer(ids, "<u4")``
    reads them. An empty or null text has no tokens. The vocabulary fixes the
    size of the automaton, so it is broadcast.
    """
    encode = text_encoder(spark.sparkContext.broadcast(automaton))

    def measure(texts: list[str]) -> dict[str, list]:
        packed = encode(texts)
        return {"ids": packed, "n_tokens": [len(p) // 4 for p in packed]}

    return text_function(measure, "ids binary, n_tokens long")


def token_decoder(spark: SparkSession, automaton: Automaton):
    """Column function from packed ids back to text; null stays null."""
    shared = spark.sparkContext.broadcast(automaton.labels)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(lambda ids: None if ids is None else decode_ids(ids, shared.value))

    return decode


def encode_and_decode(docs: DataFrame, automaton: Automaton, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, packed ``ids`` and the text they ``decoded`` to.

    Both directions run in one worker, which halves the memory of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    encode = text_encoder(shared)

    def both(texts: list[str]) -> dict[str, list]:
        packed = encode(texts)
        return {"n_tokens": [len(p) // 4 for p in packed], "ids": packed,
                "decoded": [decode_ids(p, shared.value.labels) for p in packed]}

    return measure_texts(docs, text_function(both, "n_tokens long, ids binary, decoded string"), id_col, text_col)


def digest(packed_or_text: Column) -> Column:
    return F.sha2(packed_or_text.cast("binary"), 256)
