"""Main text of web pages by the maximum-scoring subsequence of their tokens.

A page is read as a sequence of words, which score positive, and tags, which
score negative or nothing. The contiguous run with the highest sum, found in
one scan, is the content region. How much a word (in or out of a link) and
each tag count is learned from pages whose authors marked the article
themselves with an ``<article>`` or ``<main>`` element. Elements that are never
part of an article are left out wherever they stand, but the first marked
article of a page is read whatever it stands in.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm.texts import text_function

#: A comment, declaration or tag; a quoted attribute value may hold ">".
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.S)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noframes"}
APART = {"nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "menu", "object", "head"}
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar"
    r"|footer|comments?|disqus\w*|repl(?:y|ies)|cookies?|consent|gdpr|notices?|newsletter|subscribe"
    r"|popup|modal|share|sharing|social|related|recommended|search|contentinfo|complementary"
    r"|navigation)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
BLOCKS = set("address article aside blockquote body center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
MARKED = {"article", "main"}
#: Names that say what else a page holds, such as "has-sidebar" on its main column.
BESIDE = re.compile(r"(?<![\w-])(?:has|with|no)[_-][\w-]+", re.I)
#: Elements whose end tag may be left out, with the tags that then end them.
OPEN_ENDED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
              "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}


def tokens(page: str):
    """Yield (tag or "", closing?, attributes or text) for each piece of a page."""
    at, size = 0, len(page)
    while at < size:
        found = MARKUP.search(page, at)
        if found is None:
            yield "", False, page[at:]
            return
        if found.start() > at:
            yield "", False, page[at:found.start()]
        at = found.end()
        if found[2]:
            tag, closing = found[2].lower(), bool(found[1])
            yield tag, closing, found[3]
            if tag in RAW and not closing:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
                at = end.start() if end else size


def named_apart(attributes: str) -> bool:
    """Whether a class, id or role names a part of a page that is no article."""
    return any(ROLES.search(BESIDE.sub("", a or b or c)) for a, b, c in NAMED.findall(attributes))


def is_apart(tag: str, attributes: str, marked: int) -> bool:
    """Whether an element never belongs to the article. A header inside an article does."""
    if tag in APART or tag == "header" and not marked:
        return True
    return tag not in MARKED and tag not in ("html", "body") and named_apart(attributes)


def ends_unclosed(element: str, tag: str, closing: bool, nested: int) -> bool:
    """Whether a tag ends an open element without its end tag; ``nested`` counts the lists opened within it."""
    if element == "p":
        return tag in BLOCKS and not (closing and tag == "p")
    return element in OPEN_ENDED and (nested < 0 or not nested and not closing and tag in OPEN_ENDED[element])


def scored_sequence(page: str) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, apart?, in a marked article?) per piece; kind is a tag, "word" or "link word"."""
    found, apart, depth, nested, marked, links, met = [], "", 0, 0, 0, 0, set()
    for tag, closing, rest in tokens(page):
        if not tag:
            found.append(("link word" if links else "word", rest, bool(apart), marked > 0))
            continue
        if apart and tag in LISTS:
            nested += -1 if closing else 1
        if apart and ends_unclosed(apart, tag, closing, nested):
            apart = ""
        if tag in MARKED and (apart in ("nav", "header", "head")
                              or not closing and tag not in met and not named_apart(rest)):
            apart = ""
        if tag in MARKED:
            met.add(tag)
        if tag in MARKED and not apart:
            marked = max(0, marked + (-1 if closing else 1))
        if apart:
            if tag == apart:
                depth += -1 if closing else 1
                if not depth:
                    apart = ""
        elif not closing and tag not in VOID and is_apart(tag, rest, marked):
            apart, depth, nested = tag, 1, 0
        elif tag == "body" and not closing:
            apart = ""
        if tag == "a":
            links = 0 if closing else 1
        found.append((tag, "", bool(apart), marked > 0))
    return found


def counted_kinds(pages: list[str]) -> dict[str, list]:
    """Pieces of each kind inside and outside the marked article; none where there is no mark."""
    rows = []
    for page in pages:
        inside: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for kind, text, _, marked in scored_sequence(page):
            inside[kind][0 if marked else 1] += len(text.split()) if kind.endswith("word") else 1
        labelled = any(marked for marked, _ in inside.values())
        rows.append([{"kind": k, "marked": a, "other": b} for k, (a, b) in inside.items()] if labelled else [])
    return {"kinds": rows}


def fit_weights(pages: DataFrame, html_col: str = "html", most_kinds: int = 500) -> dict[str, float]:
    """Log-odds of lying in the article per kind of token, counted over all marked pages.

    Words are kept positive and tags at most zero. The ``most_kinds`` commonest
    kinds are kept; without a marked page only the defaults of the scan remain.
    """
    count = text_function(counted_kinds, "kinds array<struct<kind:string,marked:bigint,other:bigint>>")
    rows = (pages.select(F.explode(count(F.col(html_col))["kinds"]).alias("k"))
            .groupBy("k.kind").agg(F.sum("k.marked").alias("marked"), F.sum("k.other").alias("other"))
            .orderBy(F.desc(F.col("marked") + F.col("other")), "kind").limit(most_kinds).collect())
    odds = {r.kind: math.log((r.marked + 1) / (r.other + 1)) for r in rows}
    return {kind: max(0.1, min(3.0, value)) if kind.endswith("word") else max(-3.0, min(0.0, value))
            for kind, value in odds.items()}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the longest of equals."""
    best, kept, total, start = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, at
        total += score
        if total > best or total == best and at + 1 - start > kept[1] - kept[0]:
            best, kept = total, (start, at + 1)
    return kept


def main_text(page: str, weights: dict[str, float]) -> str:
    """The article's blocks, one per line, with white space and references resolved."""
    pieces = [(kind, text) for kind, text, apart, _ in scored_sequence(page) if not apart]
    first, last = best_run([
        weights.get(kind, 1.0) * len(text.split()) if kind.endswith("word") else weights.get(kind, -0.5)
        for kind, text in pieces])
    blocks, current = [], []
    for kind, text in pieces[first:last]:
        if kind.endswith("word"):
            current.append(text)
        elif kind in BLOCKS:
            blocks.append("".join(current))
            current = []
        elif kind == "br":
            current.append(" ")
    blocks.append("".join(current))
    lines = (" ".join(html.unescape(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def text_extractor(spark: SparkSession, weights: dict[str, float]):
    """Column function from html to ``text`` and ``n_chars``; both empty for a null or empty page."""
    shared = spark.sparkContext.broadcast(weights)

    def extract(pages: list[str]) -> dict[str, list]:
        found = [main_text(page, shared.value) for page in pages]
        return {"text": found, "n_chars": [len(text) for text in found]}

    return text_function(extract, "text string, n_chars long")
