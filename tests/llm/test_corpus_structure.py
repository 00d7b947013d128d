"""Spelling variants, repeated passages and collocations, each against a brute-force version in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapmetrics.llm import collocations, queries, repeated_passages, spelling_variants
from tests.conftest import data_root

DOCS = "doc_id bigint, text string, lang string"


def documents(spark, folder: str) -> list[tuple]:
    path = os.path.join(data_root(), folder, "documents.parquet")
    return [tuple(r) for r in spark.read.parquet(path).select("doc_id", "text", "lang").collect()]


# Spelling variants --------------------------------------------------------------------------

def counted_words(rows) -> dict[str, int]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = Counter()
    for doc, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            check = zlib.crc32(f"{doc}:{run}".encode())
            if check % 199 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}


def plain_variants(words: dict[str, int]) -> set[tuple]:
    near, gaps = defaultdict(set), defaultdict(set)
    for word in words:
        for i in range(len(word)):
            short = word[:i] + word[i + 1:]
            gaps[i, short].add(word)
            if short in words:
                near[word].add(short)
                near[short].add(word)
    for same in gaps.values():
        for word in same:
            near[word] |= same - {word}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= 5 * words[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_spelling_variants_match_brute_force(spark, folder):
    wanted = plain_variants(counted_words(documents(spark, folder)))
    got = queries.word_spelling_variants(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_near_words_of_every_length_and_place(spark):
    """Invented words with double letters, accents, chains of forms and more letters than the trie takes."""
    draw = random.Random(5)
    words = {"aaaaaa": 700, "aaaaaaa": 100, "aaaaaaaa": 9, "aabbaa": 5, "abbaaa": 5, "éclair": 6, "eclair": 31, "eclairs": 200}
    for size in (6, 7, 11, 46, 47, 48, 49, 50, 90):
        for _ in range(6):
            word = "".join(draw.choice("abß") for _ in range(size))
            words[word] = draw.choice((5, 40, 300))
            for _ in range(4):
                at = draw.randrange(size)
                words[word[:at] + draw.choice(("", "a", "b", "xa")) + word[at + 1:]] = draw.choice((5, 40, 300))
    words = {w: n for w, n in words.items() if len(w) >= 6}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants.spelling_variants(table).collect()} == plain_variants(words)


def test_a_shortened_word_is_not_shortened_again(spark):
    """An invented document in which the checksum picks a word and also what is left of that word."""
    docs = [(51887, "receiveds receieds " * 6, "en")]
    counts = {r.word: r.n for r in spelling_variants.corpus_words(spark.createDataFrame(docs, DOCS)).collect()}
    assert counts == counted_words(docs) and counts["receieds"] == 6


def test_spelling_variants_of_odd_documents(spark):
    long_run = "x" * 20_000
    rows = [(None, "tomato " * 9, None), (1, None, "en"), (2, "", "en"), (2, f"{long_run} tomatoe " * 6, "en")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS word", "2 AS n")
    found = spelling_variants.spelling_variants(spelling_variants.corpus_words(docs, typo_every=0)).collect()
    assert {tuple(r) for r in found} == {("tomato", None, "tomato", 9, 1, None), ("tomatoe", None, "tomatoe", 6, 1, None),
                                         (long_run, None, long_run, 6, 0, None)}
    assert spelling_variants.spelling_variants(spelling_variants.corpus_words(docs.limit(0))).collect() == []


# Repeated passages ----------------------------------------------------------------------------

def plain_removal(rows, window=400) -> Counter:
    seen = Counter(text[i:i + window] for text in rows for i in range(len(text) - window + 1))
    out = Counter()
    for text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = b"\x01" * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\x01+", bytes(gone)))
        out[len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")] += 1
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_repeated_passages_match_brute_force(spark, folder):
    wanted = plain_removal([(text or "").encode() for _, text, _ in documents(spark, folder)])
    got = queries.repeated_passage_removal(spark, os.path.join(data_root(), folder)).collect()
    assert Counter(tuple(r)[1:] for r in got) == wanted and any(r.n_removed for r in got)


def test_repeated_passages_in_odd_texts(spark, monkeypatch):
    """Made-up letters: passages of just enough and one byte too few, with shared ends, short periods and accents."""
    monkeypatch.setattr(repeated_passages, "STARTS_AT_ONCE", 700)
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared, lines = "".join(draw.choice("abcd") for _ in range(900)), letters(60) + "\n"
    texts = [letters(50) + shared + letters(30), letters(10) + shared[:400] + letters(700), shared[1:400] + letters(500),
             letters(80) + shared[300:] + letters(9), shared[200:650], "z" * 3000, "z" * 399, "ab" * 900 + letters(100),
             lines * 40, letters(100) + lines * 7, letters(2500), "", letters(399), letters(400)]
    rows = [(i % 9 or None, text, "en") for i, text in enumerate(texts)] + [(3, texts[3], "en"), (77, None, None), (78, texts[-1], None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS id", "'x' AS ranges", "2 AS text_hash").repartition(3)
    cut = repeated_passages.without_repeated_passages(docs).collect()
    got = Counter((r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest(),
                   r.kept.decode(errors="replace")) for r in cut)
    assert got == plain_removal([(text or "").encode() for _, text, _ in rows])
    assert repeated_passages.without_repeated_passages(docs.limit(0)).collect() == []


# Collocations -----------------------------------------------------------------------------------

def plain_collocations(rows, least=100, most=2000) -> set[tuple]:
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for phrase, a in frequent.items():
        words = phrase[1:]
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (phrase[0], *words[i:i + k])
                inside[part] = max(inside[part], a)
    found = defaultdict(list)
    for phrase, a in frequent.items():
        if inside[phrase] < a:
            lang, words = phrase[0], phrase[1:]
            cuts = [(lang, *words[:k], None, lang, *words[k:]) for k in range(1, len(words))]
            parts = [(f[c[:c.index(None)]], f[c[c.index(None) + 1:]]) for c in cuts]
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score) for lang, all_found in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(all_found)[:most], 1)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_collocations_match_brute_force(spark, folder):
    wanted = plain_collocations(documents(spark, folder))
    got = queries.phrase_collocations(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_a_shard_takes_little_memory_for_each_word():
    ids = (np.random.default_rng(3).zipf(1.3, 300_000) % 10_000).astype(np.int32)
    keys = np.arange(1, 10_001, dtype=np.uint64)
    tracemalloc.start()
    transform = collocations.burrows_wheeler(ids)
    indexing = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    collocations.phrase_counts(transform, keys, 2, keys, keys)
    counting = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert indexing < 50 * len(ids) and counting < 50 * len(ids)


def test_collocations_over_many_small_shards_and_slices(spark, monkeypatch):
    """Invented texts with few words, repeated pieces and overlapping phrases."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", 40)
    monkeypatch.setattr(collocations, "PHRASES_AT_ONCE", 7)
    draw = random.Random(1)
    rows = [(i, "".join(draw.choice(("a ", "B\t", "c ", "ça ", "a a ", ". ", "b c a", "\n")) for _ in range(30)),
             draw.choice(("en", "fr", None))) for i in range(60)] + [(1, None, "en"), (2, "", None), (3, "a " * 500, "fr")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS word", "'x' AS words", "2 AS f").repartition(3)
    got = collocations.collocations(docs, least=8, most=30).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, least=8, most=30) and len(got) > 30
    assert collocations.collocations(docs.limit(0)).collect() == []
