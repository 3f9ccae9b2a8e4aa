"""The player graph: vertices are profiles, each game an edge from White to Black.

Iterative algorithms (PageRank, connected components, hop distances) run as a
driver loop of DataFrame rounds. Every round's state is checkpointed to the
session's shared checkpoint folder, so the plan does not grow with the round
count and a lost executor only costs the current round.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.skew import (
    HOT_KEY as _HOT,
    MAX_BROADCAST_ROWS,
    balanced_join,
    counted_broadcast,
    hot_keys,
    join_presalted,
    salt_rows,
    salted_join,
)

SALT_BUCKETS = 32
from rookery.sources.workspace import checkpoint_root, work_dir


@dataclass(frozen=True)
class Graph:
    """A pair of DataFrames: ``vertices`` keyed by ``id``, ``edges`` by ``src``/``dst``.

    Nothing is removed: duplicate vertices, parallel edges, loops and edges to
    unknown vertices all stay.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        if "id" not in self.vertices.columns:
            raise ValueError("vertices need an 'id' column")
        missing = {"src", "dst"} - set(self.edges.columns)
        if missing:
            raise ValueError(f"edges need columns {sorted(missing)}")


def _prefixed(vertices: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    return vertices.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def triplets(
    g: Graph,
    vertex_columns: list[str] | None = None,
    edge_columns: list[str] | None = None,
    min_share: float = 0.01,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each edge with the vertex rows of its two ends (the motif w -[e]-> b).

    Exact string equality on ``src = w.id`` and ``dst = b.id``: edges to unknown
    or null ends drop, duplicate vertex rows multiply the edge, loops stay.
    Vertex columns come out as ``w_<col>`` and ``b_<col>``. The vertex rows
    are counted: up to ``max_broadcast_rows`` they are broadcast, and the edges
    are never shuffled; beyond that both joins shuffle, salted on hot names,
    since one account can hold a large share of the edges.
    """
    if vertex_columns is None:
        vertex_columns = [c for c in g.vertices.columns if c != "id"]
    if edge_columns is None:
        edge_columns = [c for c in g.edges.columns if c not in ("src", "dst")]
    cols = ["id"] + [c for c in vertex_columns if c != "id"]
    e = g.edges.select("src", "dst", *edge_columns).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    v = g.vertices.where(F.col("id").isNotNull()).select(*cols)
    if counted_broadcast(v, max_broadcast_rows) is not None:
        # Small enough to broadcast: the edges stay where they are, so a hot
        # name costs nothing extra.
        w = F.broadcast(_prefixed(v, "w_", cols))
        b = F.broadcast(_prefixed(v, "b_", cols))
        with_white = e.join(w, e["src"] == w["w_id"]).drop("w_id")
        return with_white.join(b, with_white["dst"] == b["b_id"]).drop("b_id")
    w = _prefixed(v, "w_", cols)
    b = _prefixed(v, "b_", cols)
    hot_src, hot_dst = end_hot_keys(e, min_share)
    with_white = salted_join(e, w, "src", "w_id", "inner", hot=hot_src).drop("w_id")
    both = salted_join(with_white, b, "dst", "b_id", "inner", hot=hot_dst).drop("b_id")
    return both


def end_hot_keys(edges: DataFrame, min_share: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Hot White names and hot Black names of the edges, found in one pass.

    Each list holds the names of at least ``min_share`` of the edges, so at
    most ``1 / min_share`` rows each. Checkpointed, so the joins that use them
    do not rescan the edges.
    """
    ends = edges.select(
        F.inline(F.array(F.struct(F.lit("src").alias("end"), F.col("src").alias(_HOT)),
                         F.struct(F.lit("dst").alias("end"), F.col("dst").alias(_HOT))))
    ).where(F.col(_HOT).isNotNull())
    total = edges.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(2), F.ceil(total * F.lit(min_share)))
    hot = _checkpoint(ends.groupBy("end", _HOT).count().where(F.col("count") >= threshold))
    return (hot.where(F.col("end") == "src").select(_HOT), hot.where(F.col("end") == "dst").select(_HOT))


def in_degrees(g: Graph) -> DataFrame:
    """Games played as Black per ``dst`` (null included): ``id, inDegree``."""
    return (
        g.edges.groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).cast("int").alias("inDegree"))
    )


def out_degrees(g: Graph) -> DataFrame:
    """Games played as White per ``src`` (null included): ``id, outDegree``."""
    return (
        g.edges.groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).cast("int").alias("outDegree"))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it from there.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the action and again for the write.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def _partitioned_checkpoint(df: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint hash-partitioned by ``keys``, keeping that partitioning.

    Joins on those keys then shuffle only their other side, which matters for
    a table joined once per round. Adaptive execution would replace the
    partitioning with an unknown one, so it is switched off for this one
    checkpoint and restored afterwards.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _checkpoint(df.repartition(n, *keys))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def page_rank(
    g: Graph,
    reset: float = 0.15,
    tol: float = 0.05,
    min_share: float = 0.01,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """PageRank run until no vertex's change exceeds ``tol``; ``id, pagerank``.

    Vertices are the distinct non-null ids; edges count when both ends are
    vertices, parallel edges and loops included, each weighing
    1 / out-degree of its source. Every vertex starts with rank = delta =
    ``reset``. Each round, vertices whose delta is strictly above ``tol`` send
    delta * weight along their out-edges; a receiver's new delta is
    (1 - reset) * the sum received and is added to its rank. The run stops when
    nothing is sent, and ranks are scaled to sum to the number of vertices.

    Parallel edges are collapsed into weights once, salted on hot sources and
    checkpointed partitioned by source. Each round counts the active vertices:
    up to ``max_broadcast_rows`` they are broadcast to the weights, beyond that
    they are shuffled to the weights' partitioning (hot sources salted).
    Vertices are numbered, and each round's deltas are written once to a folder of
    their own, so that a round reads no earlier one and the ranks are one scan of all.
    """
    if not tol > 0:
        raise ValueError("tol must be positive")
    spark = g.edges.sparkSession
    ids = g.vertices.select("id").where(F.col("id").isNotNull()).distinct()
    ids = _checkpoint(ids.withColumn("node", F.monotonically_increasing_id()))
    # One row per pair first, so that no account's games meet in one task.
    pairs = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    for end in ("src", "dst"):
        pairs = balanced_join(pairs, ids.toDF("_id", f"{end}_node"), end, "_id", max_broadcast_rows=max_broadcast_rows).drop("_id", end)
    pairs = _checkpoint(pairs.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), "n"))
    outdeg = _checkpoint(pairs.groupBy("src").agg(F.sum("n").alias("out_n")))
    weights = pairs.join(outdeg, "src").select("src", "dst", (F.col("n") / F.col("out_n")).alias("weight"))
    weights = _checkpoint(weights)
    hot = _checkpoint(hot_keys(weights, "src", min_share))
    salted = _partitioned_checkpoint(salt_rows(weights, "src", hot, SALT_BUCKETS, ["dst"]), "src", "_salt")

    folder, paths = work_dir(spark, "rank-rounds"), []
    delta = ids.select("node", F.lit(reset).alias("delta"))
    schema = delta.schema
    while True:
        paths.append(f"{folder}/{len(paths)}")
        delta.write.parquet(paths[-1])
        active = spark.read.schema(schema).parquet(paths[-1]).where(F.col("delta") > tol)
        n_active = active.count()
        if not n_active:
            break
        senders = active.withColumnRenamed("node", "a_id")
        if n_active <= max_broadcast_rows:
            # few senders: broadcast them and read the weights in place
            joined = salted.join(F.broadcast(senders), salted["src"] == senders["a_id"]).drop("_salt")
        else:
            joined = join_presalted(salted, senders, "src", "a_id", hot, SALT_BUCKETS)
        sent = joined.select(F.col("dst").alias("node"), (F.col("delta") * F.col("weight")).alias("m"))
        delta = sent.groupBy("node").agg(((1 - reset) * F.sum("m")).alias("delta"))

    rounds = spark.read.schema(schema).parquet(*paths)
    rank = _checkpoint(rounds.groupBy("node").agg(F.sum("delta").alias("rank")))
    n_vertices = ids.select(F.count(F.lit(1))).scalar()
    total = rank.select(F.sum("rank")).scalar()
    return ids.join(rank, "node").select("id", (F.col("rank") * n_vertices / total).alias("pagerank"))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(lo, hi)``, lo < hi, of edges with two non-null ends."""
    e = edges.select("src", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return e.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct non-null names at either end of an edge: ``name``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name"))
    return ends.where(F.col("name").isNotNull()).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("hi").alias("lo"), F.col("lo").alias("hi"))).toDF("u", "v")
    low = _checkpoint(both.groupBy(F.col("u").alias("n")).agg(F.least(F.col("n"), F.min("v")).alias("m")))
    linked = both.where(F.col("v") > F.col("u")).join(low, F.col("u") == F.col("n"))
    return linked.select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    low = _checkpoint(e.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("m")))
    linked = e.join(low, F.col("hi") == F.col("n"))
    to_lo = linked.where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    to_hi = low.select(F.col("m").alias("lo"), F.col("n").alias("hi"))
    return to_lo.unionByName(to_hi).distinct()


def component_stars(pairs: DataFrame) -> DataFrame:
    """The smallest node of every other node's component: ``hi, lo``, from links ``lo < hi``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink
    every component to a star around its smallest node in O(log n) rounds,
    with no per-node state held in one task. Each node's smallest neighbour is
    written before it is joined to the links, so Spark knows its size and the
    links' distribution: it broadcasts a small side and splits a hub's links.
    """
    e = _checkpoint(pairs.select("lo", "hi").distinct())
    while True:
        ends = e.select(F.col("hi").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
            e.select(F.col("lo").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
        )
        ends = ends.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
        if ends.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))).isEmpty():
            return e
        e = _checkpoint(_small_star(_checkpoint(_large_star(e))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph: ``name, component, size``.

    ``component`` is the smallest name (code point order) in the component.
    Sizes are counted from the stars, one partial sum per task, and written
    before the join, whose giant component Spark can then split.
    """
    nodes = _checkpoint(graph_nodes(edges))
    stars = component_stars(undirected_pairs(edges))
    labelled = nodes.join(stars.select(F.col("hi").alias("name"), F.col("lo").alias("component")), "name", "left")
    labelled = _checkpoint(labelled.withColumn("component", F.coalesce("component", "name")))
    sizes = _checkpoint(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("name", "component", "size")


def hop_distance(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Fewest undirected edges from the start node to every reachable node.

    ``start`` is a one-row DataFrame with column ``name``. Breadth-first
    search: each round joins the frontier to its neighbours (salted on hot
    names) and removes nodes already reached. Returns ``name, hops``.
    """
    pairs = _checkpoint(undirected_pairs(edges))
    adj = pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    adj = _checkpoint(adj)
    hot = _checkpoint(hot_keys(adj, "u"))
    reached = _checkpoint(start.select("name", F.lit(0).alias("hops")))
    frontier = reached.select("name")
    for hops in count(1):
        step = salted_join(adj, frontier.withColumnRenamed("name", "f"), "u", "f", "inner", hot=hot)
        nxt = step.select(F.col("v").alias("name")).distinct().join(reached, "name", "left_anti")
        nxt = _checkpoint(nxt)
        if nxt.isEmpty():
            return reached
        reached = _checkpoint(reached.unionByName(nxt.select("name", F.lit(hops).alias("hops"))))
        frontier = nxt
