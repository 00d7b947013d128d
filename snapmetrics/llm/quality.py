"""Text quality by positive-unlabelled learning.

Trusted good texts are known, bad ones are not: web text without a label holds
both. The classifier minimises the non-negative unbiased risk (Kiryo et al.,
2017): the risk of calling unlabelled text bad, less what the share of good
texts hidden in it contributes, never letting that difference fall below zero.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm.texts import text_function

LETTERS = re.compile(r"[^\W\d_]+")
N_FEATURES = 14


def features(text: str) -> list[float]:
    """Shares and ratios that tell prose from menus, lists, shouting, noise and repetition."""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    data = text.encode()
    letters = sum(map(len, LETTERS.findall(text)))
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    marks = sum(map(text.count, "#*$%&|<>{}[]=\\^~"))
    return [
        math.log1p(len(words)), math.log1p(len(words)) ** 2 / 10,
        len(counts) / n, counts.most_common(1)[0][1] / n if words else 0.0,
        letters / chars, upper / n, marks / n, sum(map(text.count, "!?")) / n,
        sum(map(text.count, ".,;:")) / n, sum(map(str.isdigit, text)) / chars if letters < 0.7 * chars else 0.0,
        chars / n / 10, 1 - len(set(lines)) / max(1, len(lines)), len(lines) / n,
        len(zlib.compress(data, 1)) / max(1, len(data)),
    ]


def expand(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hinges at the quantiles of each feature, so that a linear score can bend."""
    hinges = np.maximum(x[:, :, None] - edges[None], 0.0).reshape(len(x), -1)
    return np.hstack([x, hinges, np.ones((len(x), 1))])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    edges: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of being good, one per row of features."""
        z = expand((np.clip(x, -50, 50) - self.centre) / self.spread, self.edges) @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500,
             rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk with Adam over full batches of features."""
    x = np.vstack([positive, unlabelled])
    centre, spread = x.mean(0), x.std(0) + 1e-6
    edges = np.quantile((x - centre) / spread, [0.05, 0.5, 0.95], axis=0).T
    p, u = (expand((part - centre) / spread, edges) for part in (positive, unlabelled))
    weights = np.zeros(p.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ weights), sigmoid(u @ weights)
        # The logistic loss of "bad" at z is log(1 + e^z), with slope sigmoid(z).
        bad_risk = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        bad_slope = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        good_slope = prior * (p.T @ (at_p - 1)) / len(p)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(weights, edges, centre, spread)


def feature_rows(texts: list[str]) -> dict[str, list]:
    return {"features": [features(text) for text in texts]}


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float, text_col: str = "text",
                most_rows: int = 10_000) -> QualityModel:
    """Fit on the features of at most ``most_rows`` trusted good texts and as many unlabelled ones.

    The rows are those with the lowest hash of their text, the same on every
    run. ``prior`` is the share of good texts among the unlabelled. Without
    trusted or unlabelled rows every text scores ``prior``.
    """
    measure = text_function(feature_rows, "features array<double>")

    def sample(rows: DataFrame) -> np.ndarray:
        chosen = (rows.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                  .orderBy(F.xxhash64("text"), F.length("text")).limit(most_rows))
        found = chosen.select(measure(F.col("text"))["features"].alias("f")).collect()
        return np.array([row.f for row in found]).reshape(-1, N_FEATURES)

    good, web = sample(trusted), sample(unlabelled)
    prior = min(max(prior, 0.01), 0.99)
    if not len(good) or not len(web):
        flat = np.zeros(N_FEATURES * 4 + 1)
        flat[-1] = math.log(prior / (1 - prior))
        return QualityModel(flat, np.zeros((N_FEATURES, 3)), np.zeros(N_FEATURES), np.ones(N_FEATURES))
    return fit_risk(good, web, prior)


def quality_score(spark: SparkSession, model: QualityModel):
    """Column function: the probability that a text is good; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: list[str]) -> dict[str, np.ndarray]:
        rows = np.array([features(text) for text in texts]).reshape(-1, N_FEATURES)
        return {"score": shared.value.scores(rows)}

    return text_function(score, "score double")
