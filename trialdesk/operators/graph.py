"""Iterative graph algorithms on DataFrames of vertices and undirected edges.

Each round is a join of the edge list with the current vertex values and a
grouped aggregation, so the work is spread by vertex; a vertex with very
many links still reaches its reducer as one partial aggregate per map task.
Each round's result is written with a reliable ``checkpoint()`` (to the
session's checkpoint folder), so the plan stays one round deep however long
the run, and a lost executor costs at most one round.  Only one number per
round (a convergence measure) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialdesk.session import checkpoint_dir, shared_output_dir

#: Rows of a round's table for each task, so that small graphs take few tasks.
ROWS_PER_TASK = 250_000
#: Most vertices whose values are broadcast to the links; more are joined by a shuffle.
BROADCAST_VERTICES = 200_000


def _packed(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more partitions than ``rows`` rows need."""
    return df.coalesce(-(-rows // ROWS_PER_TASK) or 1)


def _round_table(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` written as a table of its own.  Unlike a checkpoint it has its true size,
    where estimates carried from round to round would multiply beyond all bounds."""
    path = shared_output_dir(df.sparkSession, "graph-round")
    (df if rows is None else _packed(df, rows)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _side(vertices: int) -> Callable[[DataFrame], DataFrame]:
    """How a table with a row for each vertex is joined."""
    return F.broadcast if vertices <= BROADCAST_VERTICES else lambda df: df


def _both_directions(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(src, dst) for both directions of each undirected edge, self-loops removed."""
    e = edges.where(F.col(a) != F.col(b))
    return (e.select(F.col(a).alias("src"), F.col(b).alias("dst"))
            .unionByName(e.select(F.col(b).alias("src"), F.col(a).alias("dst")))
            .distinct())


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id",
                         max_rounds: int = 1000) -> DataFrame:
    """(vertex, component): the smallest vertex id reachable from each vertex.

    Min-label propagation: every round each vertex takes the smallest label
    among itself and its neighbours, and then the label that this label's own
    vertex has, until no label changes.  The second step halves long chains."""
    checkpoint_dir(vertices.sparkSession)
    arcs = _both_directions(edges).checkpoint()
    arcs = _packed(arcs, arcs.count())
    labels = vertices.select(F.col(vertex).alias("v"), F.col(vertex).alias("label")).distinct().checkpoint()
    n = labels.count()
    labels, side = _packed(labels, n), _side(n)
    for _ in range(max_rounds):
        offered = (arcs.join(side(labels), arcs.src == labels.v)
                   .groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("offer")))
        ahead = labels.select(F.col("v").alias("near"), F.col("label").alias("far"))
        near = F.least("label", F.coalesce("offer", "label"))
        updated = (labels.join(side(offered), "v", "left").select("v", "label", near.alias("near"))
                   .join(side(ahead), "near", "left")
                   .select("v", F.least("near", F.coalesce("far", "near")).alias("label"),
                           F.col("label").alias("_old")))
        updated = _packed(updated, n).checkpoint()
        changed = not updated.where("label < _old").isEmpty()
        labels = updated.select("v", "label")
        if not changed:
            return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def pagerank(vertices: DataFrame, edges: DataFrame, vertex: str = "id", damping: float = 0.85,
             tolerance: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """(vertex, rank): PageRank of an undirected graph (each link counted
    once in each direction), ranks summing to 1.  Vertices without links
    spread their rank evenly over all vertices.

    Stops when the largest relative change of a round is below ``tolerance``;
    the remaining error is then at most about ``tolerance * d / (1 - d)``.
    Ranks start from each vertex's share of the links, which is close to them.
    Each round writes its ranks with a reliable checkpoint (a round reads the
    previous ranks twice, so without cutting lineage the plan would double
    every round), then one aggregation measures the change and yields the
    rank held by vertices without links for the next round."""
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    arcs = _both_directions(edges).checkpoint()
    n_arcs = arcs.count()
    arcs = _packed(arcs, n_arcs)
    degree = arcs.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    verts = (vertices.select(F.col(vertex).alias("v")).distinct()
             .join(degree, "v", "left").select("v", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint())
    n = verts.count()
    if not n:
        return verts.select(F.col("v").alias(vertex), F.lit(0.0).alias("rank"))
    verts, side = _packed(verts, n), _side(n)
    weighted = _packed(arcs.join(side(verts), arcs.src == verts.v)
                       .select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")), n_arcs).checkpoint()
    share = F.col("deg") / n_arcs if n_arcs else F.lit(1.0 / n)
    ranks = verts.select("v", (F.col("deg") == 0).alias("dangling"),
                         (F.lit((1.0 - damping) / n) + damping * share).alias("rank"))
    lost = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * lost / n
        contrib = (weighted.join(side(ranks.select("v", "rank")), weighted.src == ranks.v)
                   .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new = (ranks.join(side(contrib), "v", "left")
               .select("v", "dangling", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("_old")))
        new = _packed(new, n).checkpoint()
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("lost")).first()
        ranks = new.select("v", "dangling", "rank")
        lost = stats["lost"] or 0.0
        if stats["delta"] is None or stats["delta"] < tolerance:
            return ranks.select(F.col("v").alias(vertex), "rank")
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_rounds} rounds")


def triangles(edges: DataFrame) -> DataFrame:
    """(v, n_triangles) of every vertex on a triangle of the undirected graph of ``edges`` (a, b).

    Vertices are numbered by their number of links, and each link is looked at
    only from its lower end.  A vertex then has at most sqrt(2 * links) links to
    follow, so a hub costs no more than others.  A hub's links are not paired up."""
    checkpoint_dir(edges.sparkSession)
    arcs = _both_directions(edges).checkpoint()
    numbered = (arcs.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("links")).orderBy("links", "v")
                .select("v", F.monotonically_increasing_id().alias("number")).checkpoint())
    low, high = (numbered.select(F.col("v").alias(end), F.col("number").alias(name))
                 for end, name in (("src", "low"), ("dst", "high")))
    upward = arcs.join(low, "src").join(high, "dst").where("low < high").select("low", "high").checkpoint()
    other = upward.select("low", F.col("high").alias("higher"))
    closing = upward.select(F.col("low").alias("high"), F.col("high").alias("higher"))
    found = upward.join(other, "low").where("high < higher").join(closing, ["high", "higher"])
    corners = found.select(F.explode(F.array("low", "high", "higher")).alias("number"))
    return (corners.groupBy("number").agg(F.count(F.lit(1)).alias("n_triangles")).join(numbered, "number")
            .select("v", "n_triangles"))


def modularity(edges: DataFrame, groups: DataFrame) -> float:
    """How much more weight lies inside the groups (v, group) than chance would put there.

    ``edges`` (a, b, weight) hold each link once; 0.0 without links."""
    ends = edges.join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
    total = edges.agg(F.sum("weight")).first()[0]
    if not total:
        return 0.0
    inside = ends.where("group_a = group_b").agg(F.sum("weight")).first()[0] or 0
    held = (ends.select(F.explode(F.array("group_a", "group_b")).alias("group"), "weight")
            .groupBy("group").agg(F.sum("weight").alias("w")))
    return inside / total - held.agg(F.sum((F.col("w") / (2.0 * total)) ** 2)).first()[0]


def _moved(arcs: DataFrame, members: DataFrame, twice_total: float, turn: int, side: Callable) -> DataFrame:
    """One round of local moving: members (v, weight, group) join the linked group that gains most.

    Many move at once, and each must still gain whatever the others do.  So a group
    either takes members in a round or gives them away, and of those with the same
    way, the ones with most to gain go first: each later one must gain even after
    the weight of all before it has moved.  The modularity rises in every round."""
    held = members.groupBy("group").agg(F.sum("weight").alias("held"))
    takes = F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(2)) == 0
    gives = F.pmod(F.xxhash64("own", F.lit(turn)), F.lit(2)) == 1
    links = (arcs.join(side(members.select(F.col("v").alias("dst"), "group")), "dst")
             .groupBy(F.col("src").alias("v"), "group").agg(F.sum("w").alias("w")))
    # The own group is an option also when no link leads to it.
    options = (links.unionByName(members.select("v", "group", F.lit(0.0).alias("w")))
               .groupBy("v", "group").agg(F.sum("w").alias("w"))
               .join(side(members.select("v", "weight", F.col("group").alias("own"))), "v")
               .where((F.col("group") == F.col("own")) | (takes & gives)).join(side(held), "group"))
    at_home = F.col("group") == F.col("own")
    gain = F.col("w") - F.col("weight") * (F.col("held") - F.when(at_home, F.col("weight")).otherwise(0.0)) / twice_total
    best = options.groupBy("v", "weight", "own").agg(
        F.max(F.when(~at_home, F.struct(gain.alias("gain"), "group"))).alias("best"), F.max(F.when(at_home, gain)).alias("stay"))
    movers = best.select("v", "weight", "own", "best.group", (F.col("best.gain") - F.col("stay")).alias("more")).where("more > 1e-9")
    first, earlier = (F.desc("more"), "v"), (Window.unboundedPreceding, -1)
    moved_before = sum(F.coalesce(F.sum("weight").over(Window.partitionBy(c).orderBy(*first).rowsBetween(*earlier)), F.lit(0.0))
                       for c in ("own", "group"))
    going = (movers.withColumn("before", moved_before).where(F.col("more") > F.col("weight") * F.col("before") / twice_total + 1e-9)
             .select("v", F.col("group").alias("next")))
    return members.join(side(going), "v", "left").select(
        "v", "weight", F.coalesce("next", "group").alias("group"), F.col("group").alias("own"))


def _settled(arcs: DataFrame, members: DataFrame, twice_total: float, max_rounds: int) -> tuple[DataFrame, int]:
    """Members (v, weight, group) after rounds of local moving, and their number."""
    members = _round_table(members)
    n = members.count()
    recent = [n, n, n]
    for turn in range(max_rounds):
        moved = _round_table(_moved(arcs, members, twice_total, turn, _side(n)), n)
        recent = [*recent[1:], moved.where("group != own").count()]
        members = moved.drop("own")
        # Which groups take members changes by chance, so one quiet round says little.
        if sum(recent) <= n // 50:
            break
    return members, n


def communities(vertices: DataFrame, edges: DataFrame, vertex: str = "id", max_rounds: int = 12) -> DataFrame:
    """(vertex, community): groups that are linked more than chance would have it.

    Louvain's method: vertices move to the linked group that raises the modularity
    most; then groups become the vertices of a smaller graph, until none join.  At
    last single vertices may move once more, between the groups that have formed.
    ``edges`` (a, b, weight) hold each undirected link once.  A community is named by
    its smallest vertex.  Only numbers of moves come to the driver."""
    names = vertices.select(F.col(vertex).alias("name")).distinct()
    place = _round_table(names.select("name", F.monotonically_increasing_id().alias("v")))
    a, b = (place.toDF(end, f"v{end}") for end in "ab")
    links = edges.where("a != b").join(a, "a").join(b, "b").select("va", "vb", F.col("weight").cast("double").alias("w"))
    single = _round_table(links.toDF("src", "dst", "w").unionByName(links.select("vb", "va", "w").toDF("src", "dst", "w")))
    twice_total = single.agg(F.sum("w")).first()[0]
    weights = single.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("weight"))
    groups, arcs, joining = weights.select("v", F.col("v").alias("group")), single, bool(twice_total)
    while joining:
        own = arcs.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("weight")).withColumn("group", F.col("v"))
        # Links inside a group that is now a vertex move with it and are no reason to stay.
        members, n = _settled(arcs.where("src != dst"), own, twice_total, max_rounds)
        joining = members.select("group").distinct().count() < n
        now = members.select(F.col("v").alias("group"), F.col("group").alias("next"))
        groups = _round_table(groups.join(now, "group").select("v", F.col("next").alias("group")))
        source, target = (now.toDF(end, f"new_{end}") for end in ("src", "dst"))
        arcs = _round_table(arcs.join(source, "src").join(target, "dst")
                            .groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst")).agg(F.sum("w").alias("w")))
    if twice_total:
        groups, _ = _settled(single, weights.join(groups, "v"), twice_total, max_rounds)
    named = place.join(groups.select("v", "group"), "v", "left").withColumn("group", F.coalesce("group", "v"))
    smallest = named.groupBy("group").agg(F.min("name").alias("community"))
    return named.join(smallest, "group").select(F.col("name").alias(vertex), "community")
