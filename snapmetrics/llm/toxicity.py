"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts and lexicon are folded alike: case, accents, look-alike letters of other
scripts and digits written for letters no longer matter. The lexicon holds
whole words and word beginnings (languages that inflect or compound reuse a
stem), each weighted by how much more often labelled toxic texts use it. A
text's score grows with the weights it matches and shrinks with its length.
Harmless phrases that contain a lexicon word are exceptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm.texts import text_function

#: Letters of other scripts that look like a Latin one.
LOOK_ALIKES = dict(zip("авеікмнорстухјѕԁԛԝһгαεικνορτυχϲ", "abeikmhopctyxjsdqwhraeikvoptyxc"))
#: Digits and signs that stand for a letter. One, i and l are all read as i.
STAND_INS = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
HIDDEN = "­​‌‍⁠﻿"
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "pathetic fallacy",
              "clown fish", "clown car", "scum line", "pond scum", "sore loser")
STEM = range(3, 9)
#: A sign inside or before a word is a letter; after one it is punctuation.
SIGNS = re.compile(r"[$@](?=[^\W\d_])")


def folding_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(c): None for c in HIDDEN}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        table[code] = base if base.isascii() else chr(code).lower()
    table |= {ord(a): b for a, b in LOOK_ALIKES.items()}
    table |= {ord(a.upper()): b for a, b in LOOK_ALIKES.items() if len(a.upper()) == 1}
    for code, base in list(table.items()):
        table[code] = STAND_INS.get(base, base)
    return table | {ord(a): b for a, b in STAND_INS.items()} | {ord("L"): "i"}


FOLDS = folding_table()
APART = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Folded words, each between two spaces."""
    if "$" in text or "@" in text:
        text = SIGNS.sub(lambda m: "s" if m[0] == "$" else "a", text)
    return f" {APART.sub(' ', text.translate(FOLDS).lower())} "


def candidate_terms(texts: list[str]) -> dict[str, list]:
    """The distinct words (between spaces) and word beginnings (after a space) of each text."""
    found = []
    for text in texts:
        words = {w for w in fold(text).split() if len(w) > 2}
        found.append([f" {w} " for w in words]
                     + list({f" {w[:n]}" for w in words for n in STEM if n <= len(w)}))
    return {"terms": found}


@dataclass(frozen=True)
class Lexicon:
    """Weights by term, and the logistic curve from length-normalised weight to score."""

    weights: dict[str, float]
    slope: float = 4.0
    offset: float = -2.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(term := fold(phrase), (len(term), None))
        if len(found):
            found.make_automaton()
        return found


def matched_weight(folded: str, automaton) -> float:
    """Sum over words of the highest weight matched there, without words in exception phrases.

    Every term begins with the space before a word, which identifies the word.
    """
    if not len(automaton):
        return 0.0
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if weight is None:
            excused.append((start, end))
        elif weight > best.get(start, 0.0):
            best[start] = weight
    for start, end in excused:
        for at in [a for a in best if start <= a < end]:
            del best[at]
    return sum(best.values())


def normalised(weight: float, n_words: int) -> float:
    return weight / math.log(math.e + n_words)


def length_normalised_weights(texts: list[str], automaton) -> list[float]:
    return [normalised(matched_weight(f := fold(text), automaton), f.count(" ") - 1) for text in texts]


def fit_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                least_texts: int = 3, least_weight: float = 2.0, most_terms: int = 20_000,
                fit_rows: int = 20_000) -> Lexicon:
    """Learn a lexicon from texts labelled 1 (toxic) or 0; other labels are ignored.

    Counts cover all labelled texts. A term needs ``least_texts`` toxic texts,
    and its weight is the log ratio of its rates, less one standard error. The
    lexicon keeps the ``most_terms`` terms in most toxic texts and drops a term
    that a shorter beginning covers. The score curve is fitted to at most
    ``fit_rows`` rows. Without toxic texts the lexicon is empty.
    """
    labelled = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(text_col).alias("text"), (F.col(label_col) == 1).cast("int").alias("toxic"))
    size = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    terms = text_function(candidate_terms, "terms array<string>")
    counts = (labelled.select("toxic", F.explode(terms(F.col("text"))["terms"]).alias("term"))
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    with_term, clean = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    weight = (F.log(with_term / (size.toxic + 1)) - F.log(clean / (size.n - size.toxic + 1))
              - F.sqrt(1 / with_term + 1 / clean))
    kept = (counts.where(F.col("toxic") >= least_texts).withColumn("weight", weight)
            .where(F.col("weight") >= least_weight)
            .orderBy(F.desc("toxic"), F.desc("weight"), "term").limit(most_terms).collect())
    weights = {row.term: row.weight for row in kept}
    covered = [t for t in weights if any(
        weights.get(t.rstrip()[:n], 0) >= weights[t] for n in range(4, len(t)))]
    lexicon = Lexicon({t: w for t, w in weights.items() if t not in set(covered)})
    return calibrated(lexicon, labelled, fit_rows)


def logistic_curve(x: np.ndarray, y: np.ndarray, start: tuple[float, float], prior: float = 0.1) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ``x`` to the share of ones in ``y``, drawn lightly to ``start``.

    Newton steps are halved until the fit improves; whole steps run away where
    most rows lie on the flat parts of the curve.
    """
    points, start = np.column_stack([x, np.ones(len(x))]), np.array(start)

    def loss(curve: np.ndarray) -> float:
        bend = points @ curve
        return np.logaddexp(0, bend).sum() - y @ bend + prior / 2 * ((curve - start) ** 2).sum()

    curve = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ curve, -500, 500)))
        slope = points.T @ (p - y) + prior * (curve - start)
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + prior * np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and not loss(curve - step) < loss(curve):
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        curve = curve - step
    return float(curve[0]), float(curve[1])


def calibrated(lexicon: Lexicon, labelled: DataFrame, fit_rows: int) -> Lexicon:
    """The lexicon with the logistic curve that fits the labels."""
    measure = weight_function(labelled.sparkSession, lexicon)
    rows = (labelled.orderBy(F.xxhash64("text")).limit(fit_rows)
            .select("toxic", measure(F.col("text"))["weight"].alias("x")).collect())
    y = np.array([r.toxic for r in rows], float)
    if not 0 < y.sum() < len(y):
        return lexicon
    curve = logistic_curve(np.array([r.x for r in rows]), y, (lexicon.slope, lexicon.offset))
    return Lexicon(lexicon.weights, *curve, lexicon.exceptions)


def weight_function(spark: SparkSession, lexicon: Lexicon):
    """Column function: ``weight``, matched and normalised by length, and ``score`` from 0 to 1.

    An empty or null text matches nothing. The lexicon has a fixed most number
    of terms, so it is broadcast.
    """
    shared, built = spark.sparkContext.broadcast(lexicon), []

    def measure(texts: list[str]) -> dict[str, list]:
        if not built:
            built.append(shared.value.automaton())
        weights = length_normalised_weights(texts, built[0])
        bend = [np.clip(shared.value.slope * w + shared.value.offset, -500, 500) for w in weights]
        return {"weight": weights, "score": [float(1 / (1 + np.exp(-b))) for b in bend]}

    return text_function(measure, "weight double, score double")
