"""Quality rules: reject repetitive or incompressible text by its zstandard ratio.

Ordinary prose compresses to a narrow band of ratios that depends on how much
of it there is. Text far below the band repeats itself; text far above it is
noise such as encoded data. The whole document is judged by the band for its
length. Chunks are judged too, each by a narrower band for its own length, so
that a long bad stretch cannot hide in a good document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import zstandard

from snapmetrics.llm.texts import text_function

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, bad_chunk_share double, kept boolean")


@dataclass(frozen=True)
class Bands:
    """Allowed compressed/plain ratios: (texts shorter than so many bytes, least, most).

    From 200 bytes on, the most for a chunk lies between clean prose (0.48 at
    4096 bytes) and base64 (0.76). Hexadecimal digits (0.52) are too close to
    prose to be told apart by their ratio.
    """

    whole: tuple[tuple[float, float, float], ...] = (
        (100, 0.45, 2.0), (200, 0.35, 1.2), (400, 0.33, 1.0), (800, 0.32, 0.9),
        (1600, 0.30, 0.85), (4000, 0.28, 0.8), (16000, 0.26, 0.75), (float("inf"), 0.22, 0.75))
    chunk_bytes: int = 4096
    chunk: tuple[tuple[float, float, float], ...] = (
        (100, 0.45, 2.0), (200, 0.35, 1.2), (400, 0.33, 0.87), (800, 0.32, 0.8),
        (1600, 0.30, 0.75), (4096, 0.28, 0.72), (float("inf"), 0.25, 0.70))
    bad_chunk_share: float = 0.34
    level: int = 3


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in some window of ``window`` words which occurs at least twice.

    ``window`` is a power of two: windows of 2, 4, 8... words are numbered
    exactly from the numbers of their halves, without hashing.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < window:
        pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        ids = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:window + n] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_band(ratio: float, size: int, bands: tuple[tuple[float, float, float], ...]) -> bool:
    least, most = next((low, high) for below, low, high in bands if size < below)
    return least <= ratio <= most


def judge(texts: list[str], bands: Bands) -> dict[str, list]:
    packer = zstandard.ZstdCompressor(level=bands.level)
    rows = []
    for text in texts:
        data = text.encode()
        words = data.split()
        n_repeat = repeated_words(words)
        failed = len(words) < 20 or 100 * n_repeat > 30 * len(words)
        ratio = len(packer.compress(data)) / max(1, len(data))
        chunks = [data[i:i + bands.chunk_bytes] for i in range(0, len(data), bands.chunk_bytes)]
        bad = sum(len(c) for c in chunks if not in_band(len(packer.compress(c)) / len(c), len(c), bands.chunk))
        bad_share = bad / max(1, len(data))
        rows.append((len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
                     sum(map(text.count, SYMBOLS)), repeated_lines(text), n_repeat, failed, ratio,
                     bad_share, not failed and in_band(ratio, len(data), bands.whole)
                     and bad_share < bands.bad_chunk_share))
    names = re.findall(r"(\w+) \w+(?:,|$)", SCHEMA)
    return dict(zip(names, map(list, zip(*rows)) if rows else [[] for _ in names]))


def compression_verdict(bands: Bands = Bands()):
    """Column function: word and repetition counts, compression ratios and the verdict.

    Fails outright: under 20 words, or over 30 % of words in repeated windows.
    An empty or null text has no words and is not kept.
    """
    return text_function(lambda texts: judge(texts, bands), SCHEMA)
