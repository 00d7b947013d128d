"""Personal data by fixed formats and a semi-Markov conditional random field.

Four formats are always reported: e-mail and IP addresses, card numbers that
pass the Luhn check, and phone numbers with a country code. The random field
looks at what the formats leave over: numbers without a plus sign, written-out
e-mail addresses, or two numbers side by side that one greedy format swallows.
It scores whole candidate spans of a bounded number of pieces, and dynamic
programming picks the boundaries and kinds of a stretch together.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from snapmetrics.llm.texts import text_function

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Stretches that may hold an entity: digits with separators, or an address in words.
STRETCH = re.compile(
    r"[+(]?[0-9][0-9\x20()./-]{5,}[0-9]"
    r"|[A-Za-z0-9._+-]+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+"
    r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]+)+")
PIECE = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)
MOST_PIECES = 15
OUTSIDE = len(KINDS)


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, each read outwards from its @ so that long runs cost linear time."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > last and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                last = domain.end()
                found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the fixed formats, by start and then kind."""
    found = [(start, end, 0) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def span_features(span: str, before: str, after: str) -> list[float]:
    """What can be said of a candidate span as a whole, whatever its kind."""
    digits = digits_of(span)
    groups = re.findall(r"[0-9]+", span)
    n, sizes = len(digits), [len(g) for g in groups]
    words = bool(re.search(r"[\[(]at[\])]", span))
    numeric = not re.search(r"[A-Za-z]", span)
    whole = not (before[-1:].isalnum() or after[:1].isalnum())
    edges = span[:1] in "+(" or span[:1].isalnum()
    closed = span[-1:].isalnum() and span.count("(") == span.count(")")
    octets = len(groups) == 4 and span.count(".") == 3 and all(s <= 3 and int(g) <= 255 for s, g in zip(sizes, groups))
    return [
        1.0, float(whole), float(edges and closed), float(numeric), float(words and whole),
        float(octets and numeric), float(span.startswith("+")), float(10 <= n <= 11), float(12 <= n <= 15),
        float(12 <= n <= 19 and luhn(digits)), float(sizes == [4, 4, 4, 4]), float(sizes in ([3, 3, 4], [1, 3, 3, 4])),
        float(len(groups) >= 3 and n >= 9), float(len(groups) == 1), float(n < 9), float(n > 15),
        float("/" in span), float("  " in span), float("(" in span), float("-" in span),
        float(span[:1] == " " or span[-1:] == " "), len(span) / 20,
        float(span[:1] == "0" and 10 <= n <= 11 and 2 <= len(groups) <= 5 and "/" not in span and "-" not in span),
    ]


def lattice(stretch: str, before: str = "", after: str = ""):
    """Piece borders, and for each span of up to MOST_PIECES pieces its borders and features."""
    borders = [0, *(m.end() for m in PIECE.finditer(stretch))]
    spans, rows = [], []
    for i in range(len(borders) - 1):
        for j in range(i + 1, min(i + MOST_PIECES, len(borders) - 1) + 1):
            a, b = borders[i], borders[j]
            if j == i + 1 or stretch[a] in "+(" or stretch[a].isalnum() and stretch[b - 1].isalnum():
                spans.append((i, j))
                rows.append(span_features(stretch[a:b], before + stretch[:a], stretch[b:] + after))
    return borders, spans, np.array(rows)


def best_path(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The segmentation with the highest total; text outside entities goes piece by piece."""
    best, back = [0.0] + [-np.inf] * n, [None] * (n + 1)
    for (i, j), row in sorted(zip(spans, scores), key=lambda s: s[0]):
        kind = int(np.argmax(row if j == i + 1 else row[:OUTSIDE]))
        if best[i] + row[kind] > best[j]:
            best[j], back[j] = best[i] + row[kind], (i, j, kind)
    path, at = [], n
    while at:
        path.append(back[at])
        at = back[at][0]
    return path[::-1]


def expected_features(n: int, spans, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Features by kind, averaged over all segmentations, by the forward-backward sums."""
    scores = rows @ weights.T
    scores[[j > i + 1 for i, j in spans], OUTSIDE] = -np.inf
    totals = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    for (i, j), t in sorted(zip(spans, totals), key=lambda s: s[0]):
        ahead[j] = np.logaddexp(ahead[j], ahead[i] + t)
    for (i, j), t in sorted(zip(spans, totals), key=lambda s: s[0], reverse=True):
        behind[i] = np.logaddexp(behind[i], behind[j] + t)
    starts, ends = np.array(spans).T
    chance = np.exp(ahead[starts, None] + scores + behind[ends, None] - ahead[n])
    return chance.T @ rows


def training_stretches(count: int, seed: int = 7) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Stretches with known spans, drawn from the usual ways to write each kind and plain numbers."""
    random = np.random.default_rng(seed)
    number = lambda size: "".join(map(str, random.integers(0, 10, size)))
    pick = lambda *options: options[random.integers(len(options))]

    def card() -> str:
        digits = str(random.integers(3, 7)) + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        return pick("", " ", "-").join(digits[i:i + 4] for i in range(0, 16, 4))

    def national() -> str:
        """A number with its leading 0, in groups as written in France, Britain and Germany."""
        return "0" + pick(" ", " ", ".").join(pick(
            (number(1), number(2), number(2), number(2), number(2)), (f"{number(2)}", number(4), number(4)),
            (number(3), number(7)), (number(4), number(6))))

    def phone() -> str:
        if random.random() < 0.4:
            return national()
        area, middle, end = number(3), number(3), number(4)
        return pick("", "", "+1 ", "1-") + pick(f"({area}) {middle}-{end}", f"{area}-{middle}-{end}",
                                                f"{area}.{middle}.{end}", f"({area}) {middle} {end}")

    makers = (
        lambda: f"user{number(2)}{pick(' [at] ', '(at)', ' (at) ')}mail{pick('.', ' [dot] ', '(dot)')}org",
        lambda: ".".join(map(str, random.integers(0, 256, 4))), card, phone,
        lambda: pick(number(random.integers(7, 24)), f"{number(4)}-{number(2)}-{number(2)}",
                     f"{number(2)}/{number(2)}/{number(4)}", " ".join([str(random.integers(10, 100)), *(number(2) for _ in range(random.integers(2, 8)))]),
                     f"{number(3)}.{number(3)}.{number(3)}", f"{number(4)} {number(4)}", f"{number(1)}.{number(8)}"))
    found = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(random.integers(1, 3)):
            kind = int(random.integers(len(makers)))
            text += " " if text else ""
            made = makers[kind]()
            if kind < OUTSIDE:
                spans.append((len(text), len(text) + len(made), kind))
            text += made
        found.append((text, spans))
    return found


@lru_cache(maxsize=1)
def trained_weights(count: int = 500, rounds: int = 25, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights by kind and feature that maximise the likelihood of the training stretches."""
    examples = []
    for text, gold in training_stretches(count):
        borders, spans, rows = lattice(text)
        place, right = {b: i for i, b in enumerate(borders)}, np.zeros((OUTSIDE + 1, rows.shape[1]))
        index, inside = {s: i for i, s in enumerate(spans)}, set()
        for start, end, kind in gold:
            i, j = place[start], place[end]
            right[kind] += rows[index[i, j]]
            inside.update(range(i, j))
        for i in set(range(len(borders) - 1)) - inside:
            right[OUTSIDE] += rows[index[i, i + 1]]
        examples.append((len(borders) - 1, spans, rows, right))
    weights = np.zeros((OUTSIDE + 1, examples[0][2].shape[1]))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for first in range(0, len(examples), 25):
            part = examples[first:first + 25]
            slope = sum(right - expected_features(n, spans, rows, weights) for n, spans, rows, right in part)
            slope = slope / len(part) - decay * weights
            squares += slope ** 2
            weights = weights + rate * slope / np.sqrt(squares)
    return weights


def added_spans(text: str, fixed: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Entities that the random field finds between the fixed spans."""
    found = []
    for stretch in STRETCH.finditer(text):
        start = stretch.start()
        cuts = [(a, b) for a, b, _ in fixed if a < stretch.end() and b > start]
        for a, b in [*cuts, (stretch.end(), stretch.end())]:
            part = text[start:max(start, a)]
            while len(part) >= 7:
                # Very long stretches go in windows; a window's last entity may continue, so restart there.
                window = part[:400]
                borders, spans, rows = lattice(window, text[max(0, start - 1):start], text[start + len(window):][:1])
                path = best_path(len(borders) - 1, spans, rows @ weights.T)
                step = len(window)
                if len(part) > len(window):
                    step = next((borders[i] for i, j, _ in reversed(path) if len(window) - borders[i] >= 100), step) or step
                found += [(start + borders[i], start + borders[j], kind) for i, j, kind in path
                          if kind < OUTSIDE and borders[i] < step]
                start, part = start + step, part[step:]
            start = max(start, b)
    return found


def find_personal_data(texts: list[str], weights: np.ndarray) -> dict[str, list]:
    """Spans as structs, in code points with the end exclusive, by start and then kind."""
    rows = []
    for text in texts:
        fixed = format_spans(text)
        more = added_spans(text, fixed, weights)
        every = sorted([(*s, True) for s in fixed] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))
        rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_format": f} for a, b, k, f in every])
    return {"spans": rows}


def redact(texts: list[str], weights: np.ndarray) -> dict[str, list]:
    """Texts with each found span replaced by its kind in brackets; overlapping spans become one."""
    cleaned = []
    for text, spans in zip(texts, find_personal_data(texts, weights)["spans"]):
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        cleaned.append("".join([*parts, text[at:]]))
    return {"text": cleaned}


def personal_data_finder():
    """Column function: ``spans``, an array of kind, start, end and whether a fixed format matched.

    A null or empty text has no spans.
    """
    weights = trained_weights()
    return text_function(lambda texts: find_personal_data(texts, weights),
                         "spans array<struct<kind:string,start:bigint,end:bigint,by_format:boolean>>")


def personal_data_redactor():
    """Column function: ``text`` with personal data replaced by markers such as ``[EMAIL]``."""
    weights = trained_weights()
    return text_function(lambda texts: redact(texts, weights), "text string")
