"""Playing strength from results alone (the Bradley-Terry model), and ratings day by day.

Account a beats b with probability s(a) / (s(a) + s(b)). Strengths are the
numbers under which every account's expected points equal those it scored, each
account being taken to have also won and lost once against an opponent of
strength 1. That puts separate groups of accounts on one scale and keeps every
strength finite.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.columns import DRAW_WORDS
from rookery.operators.edges import is_win
from rookery.operators.graph import SALT_BUCKETS, _checkpoint, _partitioned_checkpoint
from rookery.operators.skew import MAX_BROADCAST_ROWS, balanced_join, hot_keys, join_presalted, salt_rows, salted_join
from rookery.sources.workspace import work_dir

#: Fitting stops when every strength is proven to be this close to its exact value.
RELATIVE_ERROR = 0.005
#: Largest change of a logarithm of strength in one step.
LONGEST_STEP = 3.0


def white_score(white_result: Column, black_result: Column) -> Column:
    """White's points: 1, 0.5 or 0; null unless one side won or both results are draws."""
    white, black = is_win(white_result), is_win(black_result)
    draw = white_result.isin(*DRAW_WORDS) & black_result.isin(*DRAW_WORDS)
    decided = white_result.isNotNull() & black_result.isNotNull() & (white != black)
    return F.when(decided, white.cast("double")).when(draw, 0.5)


def scored_sides(games: DataFrame, *keep: str) -> DataFrame:
    """Both sides of every game with a clear result between two accounts:
    ``name, opponent, score`` and the columns to keep.

    ``games`` needs ``src, dst, w_result, b_result``, as edges have them.
    """
    score = white_score(F.col("w_result"), F.col("b_result"))
    played = games.select("src", "dst", score.alias("score"), *keep).where("score is not null and src <> dst")
    sides = F.array(
        F.struct(F.col("src").alias("name"), F.col("dst").alias("opponent"), F.col("score")),
        F.struct(F.col("dst").alias("name"), F.col("src").alias("opponent"), (1 - F.col("score")).alias("score")),
    )
    return played.select(*keep, F.inline(sides))


def _chance(difference: Column) -> Column:
    return 1 / (1 + F.exp(-difference))


class _Links:
    """Pairs of accounts that take up values of either end.

    Up to ``max_broadcast_rows`` accounts their values are broadcast and the pairs stay
    in place; beyond that the pairs are shuffled, an account with very many
    opponents being spread over several tasks.
    """

    def __init__(self, pairs: DataFrame, accounts: int, max_broadcast_rows: int, shuffle_only: bool = False):
        self.shuffle_only = shuffle_only
        self.small = accounts <= max_broadcast_rows
        self.hot = None if self.small else _checkpoint(hot_keys(pairs, "opponent"))

    def take(self, pairs: DataFrame, values: DataFrame, end: str, **columns: str) -> DataFrame:
        values = values.select(F.col("name").alias("_end"), *(F.col(c).alias(a) for a, c in columns.items()))
        if self.small:
            return pairs.join(F.broadcast(values), F.col(end) == F.col("_end")).drop("_end")
        return salted_join(pairs, values, end, "_end", hot=self.hot, shuffle_only=self.shuffle_only).drop("_end")


class _PlacedPairs:
    """Pairs of numbered accounts (``id, opponent``) that stay in place while values come to them.

    Up to ``max_broadcast_rows`` accounts the pairs lie with their own account and the
    values of opponents are broadcast, so that sums per account need no shuffle. Beyond
    that the pairs lie with the opponent, one with very many being spread over
    several tasks, and only values and partial sums are shuffled.
    """

    def __init__(self, pairs: DataFrame, accounts: int, max_broadcast_rows: int):
        self.small = accounts <= max_broadcast_rows
        self.keys = ["id"] if self.small else ["opponent", "_salt"]
        self.columns = ["id", "opponent"] if self.small else ["id", "opponent", "_salt"]
        self.hot = None if self.small else _checkpoint(hot_keys(pairs, "opponent"))
        self.pairs = self.place(pairs if self.small else salt_rows(pairs, "opponent", self.hot, SALT_BUCKETS, ["id"]))

    def place(self, pairs: DataFrame) -> DataFrame:
        return _partitioned_checkpoint(pairs, *self.keys)

    def with_opponents(self, pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
        """``pairs`` with the opponent's ``column`` as ``theirs``."""
        values = values.select(F.col("id").alias("_end"), F.col(column).alias("theirs"))
        if self.small:
            return pairs.join(F.broadcast(values), F.col("opponent") == F.col("_end")).drop("_end")
        salt = F.col("_salt").alias("_kept")
        return join_presalted(pairs.select("*", salt), values, "opponent", "_end", self.hot, SALT_BUCKETS).withColumnRenamed("_kept", "_salt").drop("_end")

    def with_both(self, values: DataFrame, column: str) -> DataFrame:
        """All pairs with both accounts' ``column``, as ``ours`` and ``theirs``."""
        own = values.select(F.col("id").alias("_own"), F.col(column).alias("ours"))
        met = self.with_opponents(self.pairs, values, column)
        if self.small:
            return met.join(F.broadcast(own), F.col("id") == F.col("_own")).drop("_own")
        # Pairs are symmetric: who is a frequent opponent also has many pairs of its own.
        salted = salted_join(met.withColumnRenamed("_salt", "_place"), own, "id", "_own", hot=self.hot)
        return salted.withColumnRenamed("_place", "_salt").drop("_own")


def _newton_step(links: _PlacedPairs, pull: DataFrame, state: DataFrame, enough: float) -> DataFrame:
    """Solve for the change ``x`` of every account's logarithm by conjugate gradients.

    ``state`` holds each account's ``miss`` (points not yet explained), ``stiff``
    (how fast its expected points grow) and ``own`` (the part of that from the
    fixed opponent); ``pull`` the same between each pair. One pass over the pairs
    per round; a round's sums come back in one small row.
    """
    state = state.select("*", F.lit(0.0).alias("x"), F.col("miss").alias("r"), (F.col("miss") / F.col("stiff")).alias("d"))
    while True:
        spread = links.with_opponents(pull, state, "d").groupBy(F.col("id").alias("_id")).agg(F.sum(F.col("pull") * F.col("theirs")).alias("_from"))
        state = state.join(spread, F.col("id") == F.col("_id"), "left").drop("_id")
        state = _checkpoint(state.withColumn("q", F.col("stiff") * F.col("d") - F.coalesce("_from", F.lit(0.0))).drop("_from"))
        r, q, d, h = (F.col(c) for c in ("r", "q", "d", "stiff"))
        rr, rq, qq, dq = state.select(F.sum(r * r / h), F.sum(r * q / h), F.sum(q * q / h), F.sum(d * q)).first()
        if not dq:
            return state
        a = rr / dq
        ratio = max(0.0, rr - 2 * a * rq + a * a * qq) / rr
        state = state.withColumns({"x": F.col("x") + a * d, "r": r - a * q})
        left = state.select(F.max(F.abs("r") / F.col("own"))).first()[0]
        if left <= enough:
            return state
        state = state.withColumn("d", F.col("r") / h + ratio * d)


def fit_strengths(sides: DataFrame, relative_error: float = RELATIVE_ERROR, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``name, games, points, strength`` of every account, from ``scored_sides``.

    Games are summed per pair of accounts once, and accounts are numbered, so that no
    round compares names or moves the pairs. Newton's method then works on
    the logarithms of the strengths. A strength's error is at most the greatest
    unexplained number of points over the pull of the fixed opponent, over all
    accounts, which is what ends the search: the result does not depend on a
    number of rounds.
    """
    pairs = _checkpoint(sides.groupBy("name", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("points")))
    names = pairs.groupBy("name").agg(F.sum("n").alias("games"), F.sum("points").alias("points"))
    names = _checkpoint(names.withColumn("id", F.monotonically_increasing_id()))
    for end, number in (("name", "id"), ("opponent", "opponent_id")):
        numbers = names.select(F.col("name").alias("_name"), F.col("id").alias(number))
        pairs = balanced_join(pairs, numbers, end, "_name", max_broadcast_rows=max_broadcast_rows).drop("_name", end)
    pairs = _checkpoint(pairs.select("id", F.col("opponent_id").alias("opponent"), "n"))
    links = _PlacedPairs(pairs, names.count(), max_broadcast_rows)
    accounts = names.select("id", "points", F.lit(0.0).alias("log"))
    while True:
        chance = _chance(F.col("ours") - F.col("theirs"))
        expected, pull = (F.col("n") * chance).alias("expected"), (F.col("n") * chance * (1 - chance)).alias("pull")
        pull = links.place(links.with_both(accounts, "log").select(*links.columns, expected, pull))
        sums = pull.groupBy("id").agg(F.sum("expected").alias("expected"), F.sum("pull").alias("stiff"))
        alone = _chance(F.col("log"))
        own = 2 * alone * (1 - alone)
        state = accounts.join(sums, "id").select(
            "id", "points", "log", own.alias("own"), (F.col("stiff") + own).alias("stiff"),
            (F.col("points") + 1 - F.col("expected") - 2 * alone).alias("miss"),
        )
        state = _checkpoint(state)
        error = state.select(F.max(F.abs("miss") / F.col("own"))).first()[0]
        if error is None or error <= relative_error:
            return names.join(accounts.select("id", "log"), "id").select("name", "games", "points", F.exp("log").alias("strength"))
        solved = _newton_step(links, pull.drop("expected"), state, max(relative_error / 4, error / 10))
        step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), F.col("x")))
        accounts = _checkpoint(solved.select("id", "points", (F.col("log") + step).alias("log")))


# --- Ratings that change from day to day -----------------------------------------------

#: Rating and deviation of an account before its first game.
NEW_RATING, NEW_DEVIATION = 1500.0, 350.0
_Q = math.log(10) / 400
#: Days whose ratings are looked up one by one before they are merged.
DAYS_TOGETHER = 8
#: Accounts whose ratings are broadcast, twice a day; more are shuffled, so that the driver holds no more with more accounts.
BROADCAST_RATINGS = 10_000


def rating_days(sides: DataFrame, max_broadcast_rows: int = BROADCAST_RATINGS) -> DataFrame:
    """Glicko ratings with one rating period per day: ``name, day, games, rating, deviation``.

    ``sides`` are scored sides with their ``day``. A day's games are summed per
    pair of accounts, since all of them see the ratings from before the day,
    and written in a folder per day. The days then follow one another; each
    reads its own folder and the accounts' latest ratings, and writes only the
    accounts that played. Every few days these are merged into one table.
    """
    spark = sides.sparkSession
    pairs = sides.where("day is not null").groupBy("day", "name", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("points"))
    folder = work_dir(spark, "rating-days")
    pairs.repartitionByRange("day", "name").write.partitionBy("day").parquet(folder)
    schema = T.StructType([*pairs.drop("day").schema.fields, T.StructField("day", T.DateType())])
    pairs = spark.read.schema(schema).parquet(folder)
    days = [r.day for r in pairs.select("day").distinct().orderBy("day").collect()]  # one small row a day
    names = _checkpoint(pairs.select("name").distinct())
    links = _Links(pairs, names.count(), max_broadcast_rows, shuffle_only=True)
    first = (F.lit("0001-01-01").cast("date").alias("day"), F.lit(0).cast("bigint").alias("games"), F.lit(NEW_RATING).alias("rating"), F.lit(NEW_DEVIATION).alias("deviation"))
    base, out = names.select("name", *first), work_dir(spark, "ratings")
    recent: list[DataFrame] = []
    for day in days:
        latest = reduce(DataFrame.unionByName, recent, base)
        if recent:
            latest = latest.groupBy("name").agg(F.max_by(F.struct("day", "games", "rating", "deviation"), "day").alias("row")).select("name", "row.*")
        if len(recent) == DAYS_TOGETHER:
            base, recent = _checkpoint(latest), []
            latest = base
        today = links.take(pairs.where(F.col("day") == F.lit(day)).drop("day"), latest, "opponent", r2="rating", d2="deviation")
        today = links.take(today, latest, "name", r="rating", d="deviation")
        g = 1 / F.sqrt(1 + 3 * F.pow(_Q * F.col("d2") / math.pi, 2))
        today = today.withColumn("g", g).withColumn("e", 1 / (1 + F.pow(F.lit(10.0), F.col("g") * (F.col("r2") - F.col("r")) / 400)))
        sums = today.groupBy("name", "r", "d").agg(
            F.sum("n").alias("games"),
            F.sum(F.col("n") * F.col("g") * F.col("g") * F.col("e") * (1 - F.col("e"))).alias("spread"),
            F.sum(F.col("g") * (F.col("points") - F.col("n") * F.col("e"))).alias("gain"),
        )
        h = 1 / (F.col("d") * F.col("d")) + _Q * _Q * F.col("spread")
        rated = sums.select("name", F.lit(day).alias("day"), "games", (F.col("r") + _Q / h * F.col("gain")).alias("rating"), (1 / F.sqrt(h)).alias("deviation"))
        path = f"{out}/{day}"
        rated.write.parquet(path)
        recent.append(spark.read.schema(base.schema).parquet(path))
    if not days:
        return base.limit(0)
    return spark.read.schema(base.schema).parquet(*(f"{out}/{day}" for day in days))
