"""Operators that look at a whole corpus, against brute force or held-out rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapmetrics.llm import (bpe, decontamination, html_text, near_duplicates, personal_data, quality, recurrent_lm,
                             secrets, toxicity)
from snapmetrics.llm import queries
from snapmetrics.llm.texts import measure_texts
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, n int, node string, term string, item string"


def frame(spark, rows):
    """Documents from (id, text), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "a", "b", "c") for i, t in rows], SCHEMA)


def vocabulary(draw, size, letters="etaoinshrdlu"):
    return ["".join(draw.choice(letters) for _ in range(draw.randrange(3, 9))) for _ in range(size)]


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_groups(rows, threshold=0.8):
    texts = {t: bag(t) for _, t in rows}
    parent = {t: t for t in texts}

    def root(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for a, x in texts.items():
        for b, y in texts.items():
            if x == y or (x | y) and (x & y).total() >= threshold * (x | y).total():
                parent[root(a)] = root(b)
    found = {}
    for i, t in rows:
        found.setdefault(root(t), set()).add(i)
    return sorted(map(sorted, found.values()))


def near_copies(draw):
    words, rows = vocabulary(draw, 3000), []
    for size in (30, 60, 200, 400):
        for _ in range(5):
            base = [draw.choice(words) for _ in range(size)]
            for changes in (0, 0, size // 80, size // 4):
                copy = list(base)
                for at in draw.sample(range(size), changes):
                    copy[at] = draw.choice(words)
                rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_duplicates_match_brute_force(spark):
    rows = near_copies(random.Random(6))
    rows += [(900, "tick tock " * 200), (901, "tick tock " * 20), (902, None), (903, ""), (904, " \n"), (905, "one two"),
             (906, "One  Two"), (907, "word " * 40_000)]
    groups = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    found = {}
    for row in groups:
        found.setdefault(row.kept.id, []).append(row.doc_id)
    assert sorted(map(sorted, found.values())) == brute_groups(rows)
    assert all(first == min(members) for first, members in found.items())


def test_similar_pairs_within_a_large_template_family_are_joined(spark):
    # Any two texts share a template and are 0.78 similar; the two of a pair share 12 more words and are 0.82 similar.
    template = [f"t{i}" for i in range(440)]
    rows = [(i, " ".join(template + [f"p{i // 2}x{k}" for k in range(12)] + [f"o{i}x{k}" for k in range(48)]))
            for i in range(160)]
    groups = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert brute_groups(rows) == [[i, i + 1] for i in range(0, 160, 2)]
    assert {r.doc_id: r.kept.id for r in groups} == {i: i - i % 2 for i in range(160)}


def test_edited_copies_of_one_text_match_brute_force(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    rows = []
    for i in range(250):
        copy = list(base)
        for at in draw.sample(range(150), draw.randint(1, 6)):
            copy[at] = f"x{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    found = {}
    for row in near_duplicates.near_duplicate_groups(frame(spark, rows)).collect():
        found.setdefault(row.kept.id, []).append(row.doc_id)
    assert sorted(map(sorted, found.values())) == brute_groups(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = frame(spark, [(None, text), (3, text), (3, text), (4, text + " more"), (5, "alone here"), (5, "alone here")])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, text), (5, "alone here")]


def test_columns_named_like_internal_ones_are_kept(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = frame(spark, [(1, passage), (2, passage), (3, "nothing of the kind")]).selectExpr(
        "*", "'mine' AS kept_key", "'mine' AS dropped_key", "'mine' AS copies", "'mine' AS text_hash", "'mine' AS contaminated")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    clean = decontamination.without_contaminated(docs, spark.createDataFrame([("i", passage)], "item_id string, text string"))
    assert clean.columns == docs.columns and [r.doc_id for r in clean.collect()] == [3]


def test_signatures_estimate_weighted_similarity():
    a, b = (near_duplicates.shingle_bag(("x y z u v " * n + " ".join(map(str, range(60)))).split()) for n in (30, 20))
    x, y = (Counter(dict(zip(s.tolist(), c.tolist()))) for s, c in (a, b))
    signs = near_duplicates.bag_signatures([a, b], 4096)
    assert abs((signs[0] == signs[1]).mean() - (x & y).total() / (x | y).total()) < 0.04


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_contamination(text, items, window):
    low = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = low(text), set(), set()
    for item, item_text in items:
        terms = low(item_text)
        size = min(window, len(terms))
        for i in range(len(terms) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == terms[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_contamination_matches_brute_force(spark):
    draw = random.Random(7)
    words = ["a", "the", "É", "x1", "Of"]
    items = [(f"i{k}", " ".join(draw.choice(words) for _ in range(k % 9))) for k in range(12)]
    items += [("i3", items[3][1]), ("same", "the the the the the"), (None, "null id"), ("null", None)]
    rows = [(i, ", ".join(draw.choice(words) for _ in range(draw.randrange(40)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "null-id"), (103, "the " * 3000), (104, "!?")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc.id: r for r in decontamination.contamination(frame(spark, rows), benchmark, window=4).collect()}
    named = [(i, t) for i, t in items if i is not None]
    for i, text in rows:
        want = brute_contamination(text, named, 4)
        if i != 102:
            assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == want, text
    assert got[102].contaminated
    kept = decontamination.without_contaminated(frame(spark, rows), benchmark, window=4)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows if not got[i].contaminated}


def test_reordered_passage_is_found_nearby(spark):
    terms = [f"rare{i}" for i in range(13)]
    items = decontamination.item_table(spark.createDataFrame([("q", " ".join(terms))], "item_id string, text string"),
                                       "item_id", "text")
    docs = frame(spark, [(1, "filler " * 30 + " ".join(terms[::-1])), (2, "filler rare1 filler")])
    index = decontamination.build_index(docs, items.select(F.explode("terms").alias("term")))
    assert {r.doc.id for r in decontamination.proximity_matches(index, items).collect()} == {1}


def test_language_model_scores(spark):
    draw = random.Random(8)
    nouns, verbs = vocabulary(draw, 30, "bdg"), vocabulary(draw, 30, "aeiou")
    rows = [(i, " ".join(draw.choice((nouns, verbs)[k % 2]) for k in range(40))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "neverseen"), (903, " ".join(nouns * 300))]
    training = rows[:250] + [(900, None)]
    counts = Counter(w for _, t in training for w in [*(t or "").split(), "<end>"])
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = {r.doc_id: r for r in recurrent_lm.score_documents(frame(spark, rows), frame(spark, training)).collect()}
    for i, text in rows:
        tokens = [*(text or "").split(), "<end>"]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(tokens), sum(t in counts for t in tokens), total)
        assert np.isclose(got[i].base_score, sum(np.log10((counts[t] + 0.5) / mass) for t in tokens))
    held = [got[i] for i in range(250, 300)]
    # Word kinds alternate, which word counts alone cannot know: near 0.3 saved on every word.
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_language_model_learns_from_every_text(spark):
    """Invented texts: those with alternating words hash higher than 2,000 others, and still count."""
    draw = random.Random(12)
    plain, nouns, verbs = vocabulary(draw, 30, "klm"), vocabulary(draw, 30, "bdg"), vocabulary(draw, 30, "aeiou")
    hashed = lambda texts: frame(spark, enumerate(texts)).select("text", F.xxhash64("text").alias("h")).orderBy("h").collect()
    low = hashed({" ".join(draw.choices(plain, k=5)) for _ in range(4000)})[:2000]
    other = [" ".join(draw.choice((nouns, verbs)[k % 2]) for k in range(40)) for _ in range(700)]
    training = [r.text for r in low] + [r.text for r in hashed(other[50:]) if r.h > low[-1].h]
    held = recurrent_lm.score_documents(frame(spark, enumerate(other[:50])), frame(spark, enumerate(training))).collect()
    assert sum(r.score - r.base_score for r in held) > 0.2 * sum(r.n_tokens for r in held)


def test_gradients_match_differences():
    network, draw = recurrent_lm.GatedNetwork(n_classes=5, hidden=3), np.random.default_rng(9)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, y, state = draw.integers(0, 5, (4, 2)), draw.integers(0, 5, (4, 2)), draw.standard_normal((2, 3))
    slopes = network.slopes(x, y, state)[0]
    for name, weights in network.weights.items():
        at = tuple(draw.integers(0, n) for n in weights.shape)
        losses = []
        for change in (1e-5, -2e-5):
            weights[at] += change
            losses.append(network.slopes(x, y, state)[2])
        weights[at] += 1e-5
        assert np.isclose(slopes[name][at], (losses[0] - losses[1]) / 2e-5, atol=1e-6), name


def test_toxicity_sees_through_disguise(spark):
    draw = random.Random(10)
    words = vocabulary(draw, 300)
    text = lambda *more: " ".join([draw.choice(words) for _ in range(30)] + list(more))
    # "zorblak" stands for an insult.
    rows = [(text(draw.choice(["zorblak", "zorblaks"])), 1) for _ in range(60)] + [(text(), 0) for _ in range(200)] + [(text(), None)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    docs = frame(spark, enumerate([text("Zorblak"), text("z0rbl4k"), text("zоrblаk"), text("zor​blak"), text(), None, ""]))
    got = {r.doc_id: r.score for r in measure_texts(docs, toxicity.weight_function(spark, lexicon)).collect()}
    assert all(got[i] >= 0.7 for i in range(4)) and all(got[i] < 0.5 for i in range(4, 7))


def test_toxicity_curve_fits_many_rows_on_its_flat_parts():
    """Made-up weights of 13,000 clean and 1,400 toxic texts: whole Newton steps end with a score of 1 for all."""
    draw = np.random.default_rng(4)
    x = np.r_[np.where(draw.random(13_000) < 0.97, 0, draw.exponential(0.3, 13_000)), draw.normal(3, 0.8, 1_400)]
    y = np.r_[np.zeros(13_000), np.ones(1_400)]
    slope, offset = toxicity.logistic_curve(x, y, (4.0, -2.0))
    score = 1 / (1 + np.exp(-(slope * x + offset)))
    assert slope > 0 and score[:13_000].mean() < 0.01 and score[13_000:].mean() > 0.95
    assert abs(score.sum() - y.sum()) < 1


def test_quality_is_learned_without_bad_examples(spark):
    draw = random.Random(11)
    words = vocabulary(draw, 500)
    good = lambda: ". ".join(" ".join(draw.choice(words) for _ in range(12)) for _ in range(draw.randrange(5, 30)))
    bad = lambda: " ".join(draw.choice(["BUY", "$$$", "###", "click", "1234"]) for _ in range(draw.randrange(20, 300)))
    texts = lambda *parts: spark.createDataFrame([(t,) for part in parts for t in part], "text string")
    model = quality.fit_quality(texts([good() for _ in range(200)]),
                                texts([good() for _ in range(200)], [bad() for _ in range(100)]), 2 / 3)
    docs = frame(spark, enumerate([good() for _ in range(50)] + [bad() for _ in range(50)] + [None, ""]))
    got = {r.doc_id: r.score for r in measure_texts(docs, quality.quality_score(spark, model)).collect()}
    assert sum((got[i] >= 0.3) == (i < 50) for i in range(100)) >= 97
    assert got[100] == got[101] and all(0 <= s <= 1 for s in got.values())


def test_empty_tables_give_empty_results(spark):
    none, labels = frame(spark, []), spark.createDataFrame([], "text string, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    some = frame(spark, [(1, "a few words"), (2, None)])
    assert near_duplicates.without_near_duplicates(none).isEmpty()
    assert decontamination.contamination(none, items).isEmpty()
    assert decontamination.without_contaminated(some, items).count() == 2
    assert secrets.find_secrets(none).isEmpty()
    assert recurrent_lm.score_documents(none, none).isEmpty()
    assert recurrent_lm.score_documents(some, none).count() == 2
    assert html_text.fit_weights(none, "text") == {}
    assert toxicity.fit_lexicon(labels).weights == {}
    flat = quality.quality_score(spark, quality.fit_quality(labels, labels, 0.4))
    assert [round(r.score, 3) for r in measure_texts(some, flat).collect()] == [0.4, 0.4]
    assert measure_texts(none, personal_data.personal_data_finder()).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages(spark, folder):
    location = os.path.join(data_root(), folder)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, location).persist()
        counts.append(docs.count())
        assert docs.columns == columns or at == len(corpus_pipeline.STAGES) - 1, name
    assert counts == sorted(counts, reverse=True) and counts[3] == counts[4] == counts[5] > 0
    assert docs.where("decoded IS NULL OR n_tokens IS NULL").isEmpty()


def test_ids_with_conflicting_quality_labels_are_not_trusted(spark, monkeypatch):
    docs = frame(spark, [(i, f"text {i}") for i in range(40)])
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(i, 0) for i in range(10, 30)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "fit_quality", lambda trusted, unlabelled, share: {r.text for r in trusted.collect()})
    trusted = queries.fitted_quality_model(docs, labels)
    assert trusted and trusted <= {f"text {i}" for i in range(10)}


def test_items_are_counted_by_their_id(spark):
    docs = frame(spark, [(1, "one two three and four five six"), (2, "seven eight"), (3, "none of it")])
    items = spark.createDataFrame([("q", "one two three"), ("q", "four five six"), (None, "seven eight")],
                                  "item_id string, text string")
    found = {r.doc.id: (r.n_hit, r.n_items, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (6, 1, ["q"]), 2: (2, 0, []), 3: (0, 0, [])}
