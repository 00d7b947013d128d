"""Graph algorithms on the follow graph, written as DataFrame joins and aggregates.

Iterative algorithms (connected components, communities) cut their lineage every
round with a reliable checkpoint in the session's checkpoint folder, so a
lost executor recomputes one round, not the whole history, and plans stay
small. Convergence is tested with one small aggregate per round; only
scalars reach the driver.

Scale notes:

- Triangles use the degree ordering of Suri and Vassilvitskii ("Counting
  triangles and the curse of the last reducer", WWW 2011): every edge points
  from the lower- to the higher-degree end, so no vertex has more than
  sqrt(2m) out-edges and a celebrity never expands its whole neighbourhood.
- Connected components use the alternating large-star / small-star rounds of
  Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC
  2014), which converge in O(log^2 n) rounds regardless of the diameter.
- Similar creators use exact prefix filtering with positional pruning
  applied to classes of entries before pairing, with positions from a
  global sort, and verify every candidate's Jaccard exactly.
- Friend-of-friend suggestions and two-hop reach are, by definition, the
  paths u -> v -> w; their volume is the sum over v of in-degree times
  out-degree. The path join is keyed on v, a v with very many paths is dealt
  over several tasks, and paths are partially aggregated per (u, w) before
  they are shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmetrics.functions.numeric import zero_if_null
from snapmetrics.operators.link_ranks import link_ranks
from snapmetrics.plans.positions import positions_within
from snapmetrics.plans.skew import join_by_output
from snapmetrics.plans.storage import reliable_checkpoint


def user_edges(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) follow pairs between different users ids."""
    ids = users.where(F.col("id").isNotNull()).select("id").distinct()
    edges = (follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull()
                           & (F.col("follower_id") != F.col("followee_id")))
             .select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).distinct())
    edges = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst")


def undirected_edges(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct undirected edges as (a, b) with a < b."""
    e = user_edges(users, follows)
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


# PageRank -----------------------------------------------------------------------

def follower_pagerank(users: DataFrame, follows: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-10, max_rounds: int = 300,
                      rounds_per_checkpoint: int = 8) -> DataFrame:
    """PageRank over distinct follow edges between users, dangling mass spread evenly.

    rank(v) = (1 - d)/n + d * (sum over u -> v of rank(u)/out(u) + dangling/n).
    Since the dangling mass is spread like the teleport term, rank is the
    normalised solution x / sum(x) of the sparse system
    x = (1 - d)/n + d * P^T x (Del Corso, Gulli and Romani, "Fast PageRank
    computation via a sparse linear system", 2005), which :func:`link_ranks`
    solves. Ranks that have not settled after ``max_rounds`` are an error.
    """
    nodes = reliable_checkpoint(users.where(F.col("id").isNotNull()).select("id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0).cast(T.LongType()).alias("followers"),
                            F.lit(None).cast(T.DoubleType()).alias("rank"))
    edges = reliable_checkpoint(user_edges(users, follows))
    ranks = link_ranks(edges, nodes.withColumn("s0", F.lit(1.0 / n)), 1, damping, tolerance, max_rounds,
                       rounds_per_checkpoint)
    followers = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    return ranks.join(followers, "id", "left").select("id", *zero_if_null("followers"), F.col("x0").alias("rank"))


# Connected components -----------------------------------------------------------------

def _both_ways(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Distinct (u, v) and (v, u) for each of the named pairs of columns, ends that are equal left out."""
    ends = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for pair in pairs for a, b in (pair, pair[::-1])]
    return rows.select(F.explode(F.array(*ends)).alias("e")).select("e.*").where("u != v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood, larger node first."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(lower: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours v to the smallest of them."""
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    return _both_ways(lower.join(smallest, "u"), ("v", "m"), ("u", "m"))


def _in_stars(edges: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, and none has both a smaller and a larger one."""
    sides = edges.groupBy("u").agg(F.count(F.when(F.col("v") < F.col("u"), 1)).alias("lo"),
                                   F.count(F.when(F.col("v") > F.col("u"), 1)).alias("hi"))
    return sides.where((F.col("lo") > 1) | ((F.col("lo") > 0) & (F.col("hi") > 0))).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component_id) for every node of undirected pairs (u, v); the label is the smallest id.

    Rounds go on until the edges form stars, each around its smallest node.
    """
    edges = reliable_checkpoint(_both_ways(pairs, ("u", "v")))
    while not _in_stars(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    children = edges.where(F.col("u") > F.col("v")).select(F.col("u").alias("id"),
                                                          F.col("v").alias("component_id"))
    roots = edges.where(F.col("u") < F.col("v")).select(F.col("u").alias("id")).distinct() \
        .withColumn("component_id", F.col("id"))
    return children.unionByName(roots)


def component_labels(users: DataFrame, follows: DataFrame) -> DataFrame:
    """(id, component_id) for every linked user, ignoring the direction of follows."""
    return connected_components(
        undirected_edges(users, follows).select(F.col("a").alias("u"), F.col("b").alias("v")))


def follow_components(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Connected component of every user, ignoring direction, with the component's size."""
    labels = component_labels(users, follows)
    per_user = users.select("id").join(labels, "id", "left") \
        .select("id", F.coalesce("component_id", "id").alias("component_id"))
    sizes = per_user.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return per_user.join(sizes, "component_id").select("id", "component_id", "component_size")


# Triangles -------------------------------------------------------------------------------

def follow_triangles(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Degree and triangle count of every user in the undirected simple follow graph."""
    e = undirected_edges(users, follows)
    ends = e.select(F.col("a").alias("id")).unionAll(e.select(F.col("b").alias("id")))
    degree = ends.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    da = degree.select(F.col("id").alias("a"), F.col("neighbours").alias("da"))
    db = degree.select(F.col("id").alias("b"), F.col("neighbours").alias("db"))
    low_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = reliable_checkpoint(
        e.join(da, "a").join(db, "b")
        .select(F.when(low_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                F.when(low_first, F.col("b")).otherwise(F.col("a")).alias("y")))
    first = oriented.select("x", F.col("y").alias("p"))
    second = oriented.select("x", F.col("y").alias("q"))
    wedges = join_by_output(first, second, "x").where(F.col("p") < F.col("q"))
    closing = oriented.select(F.col("x").alias("p"), F.col("y").alias("q"))
    closing = closing.unionByName(closing.select(F.col("q").alias("p"), F.col("p").alias("q")))
    triangles = wedges.join(closing, ["p", "q"], "left_semi")
    members = (triangles.select(F.col("x").alias("id"))
               .unionAll(triangles.select(F.col("p").alias("id")))
               .unionAll(triangles.select(F.col("q").alias("id"))))
    counts = members.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return (users.select("id").join(degree, "id", "left").join(counts, "id", "left")
            .select("id", *zero_if_null("neighbours", "triangles")))


# Paths of length two ------------------------------------------------------------------

def follow_suggestions(users: DataFrame, follows: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` accounts followed by the accounts each user follows, by number of such paths.

    The per-user top-k uses ``row_number`` with a rank filter, which Spark
    turns into a partial group limit before the shuffle.
    """
    e = reliable_checkpoint(user_edges(users, follows))
    first = e.select(F.col("src").alias("user_id"), F.col("dst").alias("via"))
    second = e.select(F.col("src").alias("via"), F.col("dst").alias("candidate_id"))
    paths = join_by_output(first, second, "via").where(F.col("candidate_id") != F.col("user_id"))
    scores = paths.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("score"))
    followed = e.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"))
    fresh = scores.join(followed, ["user_id", "candidate_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("candidate_id"))
    return (fresh.withColumn("suggestion_rank", F.row_number().over(order))
            .where(F.col("suggestion_rank") <= k)
            .select("user_id", "candidate_id", "score",
                    F.col("suggestion_rank").cast(T.IntegerType())))


def two_hop_reach(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Distinct direct followers and distinct accounts within two follow steps, per user."""
    ids = users.where(F.col("id").isNotNull()).select("id").distinct()
    raw = (follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
           .select(F.col("follower_id").alias("w"), F.col("followee_id").alias("u")).distinct()
           .join(ids.withColumnRenamed("id", "w"), "w", "left_semi")
           .join(ids.withColumnRenamed("id", "u"), "u", "left_semi"))
    edges = reliable_checkpoint(raw.select("w", "u"))
    direct = edges.where(F.col("w") != F.col("u"))
    hop2 = (join_by_output(edges.select("w", F.col("u").alias("v")), edges.select(F.col("w").alias("v"), "u"), "v")
            .select("w", "u").where(F.col("w") != F.col("u")))
    reach = direct.unionByName(hop2).distinct().groupBy("u").agg(F.count(F.lit(1)).alias("reach_2"))
    direct_n = direct.groupBy("u").agg(F.count(F.lit(1)).alias("direct"))
    return (ids.join(direct_n.withColumnRenamed("u", "id"), "id", "left")
            .join(reach.withColumnRenamed("u", "id"), "id", "left")
            .select("id", *zero_if_null("direct", "reach_2")))


# Similar creators -------------------------------------------------------------------------

def similar_creators(users: DataFrame, follows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs of users whose follower sets have Jaccard similarity of at least ``threshold``.

    Exact, by prefix filtering with positional pruning (Xiao, Wang, Lin and
    Yu, "Efficient similarity joins for near duplicate detection", WWW 2008).
    Followers are ordered rarest first; a pair with Jaccard >= t must share a
    follower within both sets' first ``s - ceil(t s) + 1`` (the prefix), and
    at their first shared prefix follower, one plus the smaller number of
    followers left after it must reach ``ceil(t (s1 + s2) / (1 + t))``.
    Because frequent followers come last, a follower of very many sets is in
    the prefix of small sets only, and the pruning is applied to classes of
    (follower, set size, followers left) before any entries are paired, so
    entries that cannot qualify together, such as two size-2 sets sharing
    only a prolific follower, are never paired. Positions within a set come
    from :func:`snapmetrics.plans.positions.positions_within`, so a
    celebrity's follower set is never sorted in one task. Candidates are then
    verified exactly.
    """
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    ids = users.where(F.col("id").isNotNull()).select(F.col("id").alias("a")).distinct()
    followers = reliable_checkpoint(
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .select(F.col("followee_id").alias("a"), F.col("follower_id").alias("f")).distinct()
        .join(ids, "a", "left_semi"))
    sizes = followers.groupBy("a").agg(F.count(F.lit(1)).alias("size"))
    frequency = followers.groupBy("f").agg(F.count(F.lit(1)).alias("freq"))
    ordered = followers.join(frequency, "f").join(sizes, "a")
    positioned = positions_within(ordered, "a", [F.col("freq"), F.col("f")])
    ceil_ts = F.floor((F.col("size") * num + (den - 1)) / den)
    prefix = reliable_checkpoint(
        positioned.where(F.col("position") <= F.col("size") - ceil_ts + 1)
        .select("f", "a", "size", (F.col("size") - F.col("position")).alias("rem")))
    classes = prefix.select("f", "size", "rem").distinct()
    c1 = classes.select("f", F.col("size").alias("s1"), F.col("rem").alias("r1"))
    c2 = classes.select("f", F.col("size").alias("s2"), F.col("rem").alias("r2"))
    overlap_needed = F.floor(((F.col("s1") + F.col("s2")) * num + (num + den - 1)) / (num + den))
    compatible = (c1.join(c2, "f")
                  .where((F.col("s2") * den >= F.col("s1") * num)
                         & (F.col("s2") * num <= F.col("s1") * den)
                         & (F.least("r1", "r2") + 1 >= overlap_needed)))
    e1 = prefix.select("f", F.col("a").alias("user_a"), F.col("size").alias("s1"), F.col("rem").alias("r1"))
    e2 = prefix.select("f", F.col("a").alias("user_b"), F.col("size").alias("s2"), F.col("rem").alias("r2"))
    candidates = (e1.join(compatible, ["f", "s1", "r1"]).join(e2, ["f", "s2", "r2"])
                  .where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct())
    size_a = sizes.select(F.col("a").alias("user_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("a").alias("user_b"), F.col("size").alias("size_b"))
    shared = (candidates.join(followers.select(F.col("a").alias("user_a"), "f"), "user_a")
              .join(followers.select(F.col("a").alias("user_b"), "f"), ["user_b", "f"])
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("shared")))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (shared.join(size_a, "user_a").join(size_b, "user_b")
            .where(F.col("shared") * den >= union * num)
            .select("user_a", "user_b", (F.col("shared") / union).cast(T.DoubleType()).alias("similarity")))


# Equivalent SQL (DuckDB), run by the tests for the exact graph reports.
_USER_EDGES = """
e AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows
      WHERE follower_id <> followee_id
        AND follower_id IN (SELECT id FROM users) AND followee_id IN (SELECT id FROM users))"""

FOLLOW_COMPONENTS_SQL = f"""
WITH RECURSIVE {_USER_EDGES},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(a, b) AS (SELECT id, id FROM users UNION SELECT r.a, u.b FROM reach r JOIN u ON r.b = u.a)
SELECT a AS id, min(b) AS component_id, count(*) AS component_size FROM reach GROUP BY a"""

FOLLOW_TRIANGLES_SQL = f"""
WITH {_USER_EDGES},
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
t AS (SELECT s1.a AS x, s1.b AS y, s2.b AS z FROM s s1 JOIN s s2 ON s1.a = s2.a AND s1.b < s2.b
      JOIN s s3 ON s3.a = s1.b AND s3.b = s2.b),
m AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t),
tc AS (SELECT id, count(*) AS n FROM m GROUP BY id),
d AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM s UNION ALL SELECT b FROM s) GROUP BY id)
SELECT u.id, coalesce(d.n, 0) AS neighbours, coalesce(tc.n, 0) AS triangles
FROM users u LEFT JOIN d ON u.id = d.id LEFT JOIN tc ON u.id = tc.id"""

FOLLOW_SUGGESTIONS_SQL = f"""
WITH {_USER_EDGES},
c AS (SELECT e1.src AS user_id, e2.dst AS candidate_id, count(*) AS score
      FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e2.dst <> e1.src GROUP BY 1, 2),
f AS (SELECT c.* FROM c WHERE NOT EXISTS
        (SELECT 1 FROM e WHERE e.src = c.user_id AND e.dst = c.candidate_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id)
                     AS INTEGER) AS suggestion_rank FROM f)
SELECT user_id, candidate_id, score, suggestion_rank FROM r WHERE suggestion_rank <= 5"""

TWO_HOP_REACH_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS w, followee_id AS u FROM follows
           WHERE follower_id IN (SELECT id FROM users) AND followee_id IN (SELECT id FROM users)),
d AS (SELECT u, count(*) AS n FROM e WHERE w <> u GROUP BY u),
r AS (SELECT u, count(*) AS n FROM (
        SELECT w, u FROM e WHERE w <> u
        UNION SELECT e1.w, e2.u FROM e e1 JOIN e e2 ON e1.u = e2.w WHERE e1.w <> e2.u) GROUP BY u)
SELECT users.id, coalesce(d.n, 0) AS direct, coalesce(r.n, 0) AS reach_2
FROM users LEFT JOIN d ON users.id = d.u LEFT JOIN r ON users.id = r.u"""


# Communities ---------------------------------------------------------------------------

def follower_community_labels(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Communities by label propagation (Raghavan, Albert and Kumara, Phys. Rev. E 2007).

    Density is judged on mutual follows: two users are linked when each
    follows the other, so one-way follows of celebrities, which would pull
    everyone into one label, do not merge communities. Every user starts
    with its own id as label and adopts the label most common among its
    linked neighbours, counting its own label as one vote; ties go to the
    smallest label. Users without mutual links keep their own id.

    Linked users never change in the same round, so every change makes more
    links agree, or as many on a smaller label. Labels therefore always
    settle, and rounds go on until they have.
    """
    directed = user_edges(users, follows)
    e = (directed.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
         .agg(F.count(F.lit(1)).alias("directions"))
         .where(F.col("directions") == 2).select("a", "b"))
    links = reliable_checkpoint(e.select(F.col("a").alias("u"), F.col("b").alias("v"))
                                .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v"))))
    labels = reliable_checkpoint(users.where(F.col("id").isNotNull()).select("id").distinct()
                                 .withColumn("label", F.col("id")))
    turn = 0
    while not (wanted := reliable_checkpoint(_wanted_labels(links, labels, turn))).isEmpty():
        # Of linked users that want to change, the one with the lowest draw goes first.
        rivals = (links.join(wanted.select(F.col("id").alias("u"), "draw"), "u")
                  .groupBy(F.col("v").alias("id")).agg(F.min("draw").alias("rival")))
        first = (wanted.join(rivals, "id", "left").where("rival IS NULL OR draw < rival")
                 .select("id", F.col("wanted").alias("new")))
        labels = reliable_checkpoint(labels.join(first, "id", "left")
                                     .select("id", F.coalesce("new", "label").alias("label")))
        turn += 1
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("community_id"), "community_size"))


def _wanted_labels(links: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """(id, wanted, draw) of users whose neighbours prefer another label; draws differ every turn."""
    votes = (links.join(labels.select(F.col("id").alias("v"), "label"), "v").select("u", "label")
             .unionByName(labels.select(F.col("id").alias("u"), "label")))
    counts = votes.groupBy("u", "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(F.col("u").alias("id")).agg(
        F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("top"))
    return (labels.join(best.select("id", (-F.col("top.neg")).alias("wanted")), "id")
            .where("wanted != label")
            .select("id", "wanted", F.struct(F.xxhash64("id", F.lit(turn)).alias("hash"), "id").alias("draw")))


SIMILAR_CREATORS_SQL = """
WITH f AS (SELECT DISTINCT followee_id AS a, follower_id AS f FROM follows
           WHERE follower_id IS NOT NULL AND followee_id IN (SELECT id FROM users)),
sz AS (SELECT a, count(*) AS n FROM f GROUP BY a),
sh AS (SELECT x.a AS user_a, y.a AS user_b, count(*) AS shared FROM f x JOIN f y ON x.f = y.f AND x.a < y.a
       GROUP BY 1, 2)
SELECT sh.user_a, sh.user_b, CAST(sh.shared AS DOUBLE) / (sa.n + sb.n - sh.shared) AS similarity
FROM sh JOIN sz sa ON sa.a = sh.user_a JOIN sz sb ON sb.a = sh.user_b
WHERE 2 * sh.shared >= sa.n + sb.n - sh.shared"""
