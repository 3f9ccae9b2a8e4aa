"""How accounts hang together: how deep each sits in the playing network, and how
many others it reaches through opponents of opponents.

Both work on links between accounts that have played each other. A round joins
every link with what is known of the account at its other end, links of very
busy accounts being spread over several tasks, and sums it up per
account by partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.graph import SALT_BUCKETS, _checkpoint, _partitioned_checkpoint, component_stars, graph_nodes, undirected_pairs
from rookery.operators.skew import balanced_join, hot_keys, join_presalted, salt_rows, salted_join
from rookery.sources.workspace import work_dir

#: Size of a distinct-count sketch, as a power of two: a standard error of 1.6%.
SKETCH_BITS = 12
#: Share of a connected group from which an account counts as reaching about all of it.
NEARLY_ALL = 0.95
#: Groups up to this size are counted exactly, as their sketches still list every account.
FEW_ACCOUNTS = 384


def numbered_links(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Both directions of every pair of accounts that have played, by the ids that ``names`` gives: ``id, opponent``."""
    pairs = undirected_pairs(edges)
    for end in ("lo", "hi"):
        pairs = balanced_join(pairs, names.toDF("_name", f"{end}_id"), end, "_name").drop("_name", end)
    ends = F.array(F.struct(F.col("lo_id").alias("id"), F.col("hi_id").alias("opponent")), F.struct(F.col("hi_id").alias("id"), F.col("lo_id").alias("opponent")))
    return pairs.select(F.inline(ends))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``name, opponents, core`` of every account named in a game.

    An account's core number is the greatest k for which it belongs to a set of
    accounts that each have k opponents within the set. Starting from the number
    of opponents, every account lowers its number to the greatest h for which h
    of its opponents have at least h; once none changes, these are the core
    numbers (Lü et al., 2016). Opponents are counted per number, so a busy
    account never gathers its opponents in one place. Accounts are numbered once, and
    the links stay in place from round to round, so that names are not shuffled again.
    """
    names = _checkpoint(graph_nodes(edges).select("name", F.monotonically_increasing_id().alias("id")))
    links = _checkpoint(numbered_links(edges, names))
    hot = _checkpoint(hot_keys(links, "opponent"))
    degree = _checkpoint(links.groupBy("id").agg(F.count(F.lit(1)).alias("opponents")))
    links = _partitioned_checkpoint(salt_rows(links, "opponent", hot, SALT_BUCKETS, ["id"]), "opponent", "_salt")
    core = degree.select("id", F.col("opponents").alias("core"))
    busier_first = Window.partitionBy("id").orderBy(F.desc("value"))
    while True:
        met = join_presalted(links, core.select(F.col("id").alias("other"), F.col("core").alias("value")), "opponent", "other", hot, SALT_BUCKETS)
        counts = met.groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select("id", F.least("value", F.sum("n").over(busier_first)).alias("h"))
        lower = reached.groupBy("id").agg(F.max("h").alias("h"))
        step = _checkpoint(core.join(lower, "id").select("id", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("changed")))
        core = step.drop("changed")
        if step.where("changed").isEmpty():
            break
    known = degree.join(core, "id")
    zero = F.lit(0).cast("bigint")
    return names.join(known, "id", "left").select("name", F.coalesce("opponents", zero).alias("opponents"), F.coalesce("core", zero).alias("core"))


def whole_circles(links: DataFrame, known: DataFrame) -> DataFrame:
    """The connected group of every account: ``id, size, whole``.

    ``known`` holds a sketch ``seen`` of each account alone. ``size`` counts the
    group's accounts, ``whole`` is what their merged sketches estimate.
    """
    stars = component_stars(links.where("id < opponent").toDF("lo", "hi"))
    placed = _checkpoint(known.join(stars.withColumnRenamed("hi", "id"), "id", "left").select("id", "seen", F.coalesce("lo", "id").alias("circle")))
    circles = placed.groupBy("circle").agg(F.count(F.lit(1)).alias("size"), F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("whole"))
    return _checkpoint(balanced_join(placed.drop("seen"), circles.withColumnRenamed("circle", "_circle"), "circle", "_circle").select("id", "size", "whole"))


def reach(edges: DataFrame, furthest: int = 4, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``name, within, accounts``: about how many other accounts are at most so many games apart.

    Every account holds a distinct-count sketch of the accounts it reaches,
    starting with itself, and takes over those of its opponents once per game of
    distance. Small counts are exact; the standard error of large ones is
    1.04 / sqrt(2 ** sketch_bits).

    An account reaches at least what each opponent reached one game earlier, and at
    most its connected group. Once these bounds all but meet, their middle is the
    answer and no more sketches are sent to the account. Its opponents follow a game
    later, so that they do not need its sketch either.
    """
    names = _checkpoint(graph_nodes(edges).select("name", F.monotonically_increasing_id().alias("id")))
    links = _checkpoint(numbered_links(edges, names))
    hot = _checkpoint(hot_keys(links, "opponent"))
    known = _checkpoint(names.groupBy("id").agg(F.hll_sketch_agg("name", F.lit(sketch_bits)).alias("seen")))
    state = whole_circles(links, known).withColumn("reached", F.lit(1).cast("bigint"))
    enough = F.when(F.col("size") > FEW_ACCOUNTS, NEARLY_ALL * F.col("whole")).otherwise(F.col("whole"))
    found = []
    for within in range(1, furthest + 1):
        met = salted_join(links, state.select(F.col("id").alias("other"), F.col("reached").alias("least")), "opponent", "other", hot=hot)
        least = met.groupBy("id").agg(F.max("least").alias("least"))
        state = state.join(least, "id", "left").withColumn("reached", F.greatest("reached", "least")).drop("least")
        state = _checkpoint(state.withColumn("settled", F.col("reached") >= enough))
        unsettled = _checkpoint(state.where("not settled").select(F.col("id").alias("_id")))
        wanted = balanced_join(links, unsettled, "id", "_id", "left_semi")
        met = salted_join(wanted, known.toDF("other", "seen"), "opponent", "other", hot=hot).select("id", "seen")
        merged = met.unionByName(known.join(unsettled, F.col("id") == F.col("_id"), "left_semi")).groupBy("id").agg(F.hll_union_agg("seen").alias("seen"))
        if within < furthest:
            known = merged = _stored(merged)
        counted = merged.select("id", F.hll_sketch_estimate("seen").alias("counted"))
        middle = (F.least(F.col("reached") / F.col("whole"), F.lit(1.0)) + 1) / 2 * F.col("size")
        accounts = F.when(F.col("settled"), middle).otherwise(F.col("counted")) - 1
        state = _checkpoint(state.join(counted, "id", "left").select("id", "size", "whole", F.coalesce("counted", "reached").alias("reached"), accounts.alias("accounts")))
        found.append(state.select("id", F.lit(within).alias("within"), "accounts"))
        state = state.drop("accounts")
    return names.join(reduce(DataFrame.unionByName, found), "id").select("name", "within", "accounts")


def _stored(sketches: DataFrame) -> DataFrame:
    """Sketches written once, compressed, to the shared folder and read from there."""
    folder = work_dir(sketches.sparkSession, "sketches")
    sketches.write.parquet(folder)
    return sketches.sparkSession.read.schema(sketches.schema).parquet(folder)
