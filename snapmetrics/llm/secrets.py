"""Secrets in text, with multipart credentials linked by an interval join.

Three formats are reported wherever they stand. Other parts are weak evidence:
an account identifier, a random-looking value or a service address alone is
common in harmless text. They are reported only where the parts that complete
a credential stand close by in the same text.

Only built-in functions run: patterns on the text, then joins on the few parts
found. Spans are code points with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmetrics.llm.patterns import match_spans
from snapmetrics.plans.storage import reliable_checkpoint

#: kind: (pattern, group that holds the secret, least length of that group)
FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK_PARTS = {
    "identifier": (r"""(?i:client_?id|access_?key(?:_?id)?|account(?:_?id)?|user_?(?:name|id)?|login)"""
                   r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 3),
    "value": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,60}[0-9])(?=[^A-Z]{0,60}[A-Z])(?=[^a-z]{0,60}[a-z])"
              r"[A-Za-z0-9+/]{32,}={0,2}", 0, 32),
    "endpoint": (r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[A-Za-z0-9][A-Za-z0-9.:@-]+", 0, 10),
}
#: What each part can stand for, and what a weak part needs nearby: all roles listed.
ROLES = {"assign": "secret", "hex": "secret", "value": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}
NEEDS = {"identifier": ("secret",), "value": ("identifier",), "endpoint": ("identifier", "secret")}
KINDS = [*FORMATS, *WEAK_PARTS]


def parts_of_kind(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    long_enough = F.filter(match_spans(text, pattern, group), lambda m: F.char_length(m["found"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def parts(text: Column, kinds: dict[str, tuple[str, int, int]]) -> Column:
    """All parts of the given kinds as an array of (start, place of the kind in KINDS, end)."""
    return F.concat(*(parts_of_kind(text, kind, *rule) for kind, rule in kinds.items()))


def case_of(column: Column, values: dict[str, str]) -> Column:
    pairs = [F.lit(x) for kind, value in values.items() for x in (KINDS.index(kind), value)]
    return F.element_at(F.create_map(*pairs), column)


def linked_parts(weak: DataFrame, every: DataFrame, scope: int) -> DataFrame:
    """Rows (row, part) of ``weak`` with all parts they need at most ``scope`` characters away.

    An interval join: each part is copied to every stretch of text that its
    surroundings touch, and each weak part is looked up in every stretch from
    its start to its end, so parts meet wherever they stand and only those few
    within one stretch are compared. A long text spreads over many keys.
    """
    reach = every.select(
        "row", case_of(F.col("part.kind"), ROLES).alias("role"), F.col("part.start").alias("from"),
        F.col("part.end").alias("to"),
        F.explode(F.sequence(F.floor((F.col("part.start") - scope) / scope),
                             F.floor((F.col("part.end") + scope) / scope))).alias("stretch"))
    needs = F.element_at(F.create_map(*[x for kind, roles in NEEDS.items() for x in (
        F.lit(KINDS.index(kind)), F.array(*map(F.lit, roles)))]), F.col("part.kind"))
    asked = (weak.withColumn("needs", needs).withColumn("role", F.explode("needs"))
             .withColumn("stretch", F.explode(F.sequence(F.floor(F.col("part.start") / scope),
                                                         F.floor(F.col("part.end") / scope)))))
    near = ((reach["from"] <= asked["part.end"] + scope) & (reach["to"] >= asked["part.start"] - scope)
            & ((reach["from"] >= asked["part.end"]) | (reach["to"] <= asked["part.start"])))
    met = asked.join(reach, (asked["row"] == reach["row"]) & (asked["role"] == reach["role"])
                     & (asked["stretch"] == reach["stretch"]) & near, "left_semi")
    return (met.groupBy("row", "part").agg(F.count_distinct("role").alias("met"), F.first(F.size("needs")).alias("needed"))
            .where("met = needed").select("row", "part"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, kind, end, by_format).

    A weak part that overlaps a fixed format is not reported again. Rows are
    told apart by a number of their own, written with what was found in them,
    so null and repeated ids each keep their own result. A null or empty text
    has no spans.
    """
    text = F.col(text_col)
    found = reliable_checkpoint(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col), parts(text, FORMATS).alias("fixed"),
        parts(text, WEAK_PARTS).alias("weak")))
    apart = F.filter("weak", lambda w: ~F.exists("fixed", lambda f: (f["start"] < w["end"]) & (w["start"] < f["end"])))
    some = found.where(F.size("weak") > 0).withColumn("weak", apart)
    linked = linked_parts(some.select("row", F.explode("weak").alias("part")),
                          some.select("row", F.explode(F.concat("fixed", "weak")).alias("part")), scope)
    linked = linked.groupBy("row").agg(F.collect_list("part").alias("linked"))
    def marked(column: str, by_format: bool) -> Column:
        known = F.coalesce(F.col(column), F.array().cast(found.schema["fixed"].dataType))
        return F.transform(known, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"),
                                                     p["end"].alias("end"), F.lit(by_format).alias("by_format")))

    spans = F.concat(marked("fixed", True), marked("linked", False))
    named = F.transform(F.array_sort(spans), lambda s: F.struct(
        s["start"], F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["end"], s["by_format"]))
    return found.join(linked, "row", "left").select(id_col, named.alias("spans"))
