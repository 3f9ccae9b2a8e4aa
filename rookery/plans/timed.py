"""Jobs over timed games: who played whom with which profile, when accounts sit
down to play, and how their ratings develop. And the playing strength of every
account over all games, timed or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.columns import game_points, opening_name, player_key, url_tail
from rookery.operators.affinity import likely_next
from rookery.operators.edges import to_edges
from rookery.operators.strength import fit_strengths, rating_days, scored_sides
from rookery.sources.tables import TableSource
from rookery.sources.workspace import checkpoint_root

#: Seconds without a game that end a sitting.
LONGEST_PAUSE = 30 * 60
#: Seconds of an account's games and snapshots that are put in order together.
SLICE_SECONDS = 3600


def timed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blitz games, each game id once."""
    return TableSource(spark, tables_dir).table("blitz_games").dropDuplicates(["game_id"])


def player_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing strength of every account, from who beat whom over all games."""
    checkpoint_root(spark)
    return fit_strengths(scored_sides(to_edges(TableSource(spark, tables_dir).matches())))


def rating_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating of every account after each UTC day that it played."""
    checkpoint_root(spark)
    games = timed_games(spark, tables_dir).select(
        player_key("white.username").alias("src"), F.col("white.result").alias("w_result"),
        player_key("black.username").alias("dst"), F.col("black.result").alias("b_result"),
        F.to_date(F.convert_timezone(None, F.lit("UTC"), "end_time")).alias("day"),
    )
    return rating_days(scored_sides(games, "day"))


# --- Sittings -----------------------------------------------------------------------


def sittings(games: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Unbroken runs of games per account: ``name, started_at, ended_at, games, points, rating_change``.

    Games in one slice of time as long as the pause always belong together, so
    they are summed first, by partial aggregation; an account then has
    at most one row per slice, however busy it is, and only these rows are put in
    order. Sides without a name and games without an end are left out.
    """
    sides = F.array(*(
        F.struct(
            player_key(f"{side}.username").alias("name"), game_points(F.col(f"{side}.result")).alias("points"),
            F.when(F.col(f"{side}.rating").isNotNull(), F.struct("end_time", "game_id", F.lit(place).alias("side"), F.col(f"{side}.rating").alias("rating"))).alias("rated"),
        ) for place, side in enumerate(("white", "black"))
    ))
    seen = games.where("end_time is not null").select("end_time", F.inline(sides)).where("name is not null")
    sums = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("games").alias("games"),
            F.sum("points").alias("points"), F.min("first").alias("first"), F.max("last").alias("last")]
    rows = seen.select("name", "points", F.col("end_time").alias("started_at"), F.col("end_time").alias("ended_at"), F.lit(1).cast("bigint").alias("games"),
                       F.col("rated").alias("first"), F.col("rated").alias("last"))
    slices = rows.groupBy("name", F.floor(F.unix_micros("started_at") / F.lit(pause * 1_000_000)).alias("slice")).agg(*sums)
    order = Window.partitionBy("name").orderBy("slice")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    marked = slices.withColumn("new", F.coalesce(gap > pause * 1_000_000, F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("new").over(order)).groupBy("name", "run").agg(*sums)
    change = F.col("last.rating") - F.col("first.rating")
    return runs.select("name", "started_at", "ended_at", "games", "points", change.alias("rating_change"))


def playing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sitting of every account: games at most half an hour apart."""
    return sittings(timed_games(spark, tables_dir))


# --- Profiles as they were ----------------------------------------------------------------


def latest_before(events: DataFrame, snapshots: DataFrame, value: Column) -> DataFrame:
    """``events`` with ``found``: the value of the name's last snapshot strictly before ``at``.

    Both tables need ``name`` and ``at``. A name's rows are put in order one slice of time
    at a time, so a busy name is many groups; what the slices before hold
    comes in as one more row, from a table of one row per name and slice.
    """
    part = F.floor(F.unix_micros("at") / F.lit(SLICE_SECONDS * 1_000_000)).alias("slice")
    value = F.struct(value.alias("v"))
    known = snapshots.where("name is not null and at is not null").select("name", part, "at", value.alias("found"))
    asked = events.select("*", part)
    newest = known.groupBy("name", "slice").agg(F.max_by("found", "at").alias("newest"))
    wanted = asked.where("name is not null and at is not null").select("name", "slice").distinct()
    grid = newest.join(wanted.withColumn("wanted", F.lit(True)), ["name", "slice"], "full")
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.withColumn("found", F.last("newest", ignorenulls=True).over(earlier)).where("wanted and found is not null")
    # In one slice: what came before it, then by time, events ahead of the snapshots of the same moment.
    rows = asked.withColumn("turn", F.lit(1)).unionByName(known.withColumn("turn", F.lit(2)), True)
    rows = rows.unionByName(carried.select("name", "slice", "found", F.lit(0).alias("turn")), True)
    spread = F.when(F.col("name").isNull(), F.xxhash64(*events.columns))  # nameless events find nothing
    order = Window.partitionBy("name", "slice", spread).orderBy(F.col("at").asc_nulls_first(), "turn")
    found = rows.withColumn("found", F.last("found", ignorenulls=True).over(order)).where("turn = 1")
    return found.select(*events.columns, F.col("found.v").alias("found"))


PROFILE_FIELDS = ("fetched_at", "title", "status", "followers")


def profile_as_of_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timed game with both players' profiles as they stood when it ended."""
    games = timed_games(spark, tables_dir)
    sides = F.array(*(F.struct(F.lit(s).alias("side"), player_key(f"{s}.username").alias("name")) for s in ("white", "black")))
    events = games.select("game_id", F.col("end_time").alias("at"), F.inline(sides))
    snapshots = TableSource(spark, tables_dir).table("profile_snapshots").withColumns({"name": F.col("username"), "at": F.col("fetched_at")})
    found = latest_before(events, snapshots, F.struct(*PROFILE_FIELDS))
    side = lambda s: F.first(F.when(F.col("side") == s, F.struct("name", "found")), ignorenulls=True).alias(s)
    columns = [c for s in ("white", "black") for c in (F.col(f"{s}.name").alias(s), *(F.col(f"{s}.found.{f}").alias(f"{s}_{f}") for f in PROFILE_FIELDS))]
    return found.groupBy("game_id").agg(F.first("at").alias("end_time"), side("white"), side("black")).select("game_id", "end_time", *columns)


# --- Openings an account may take up --------------------------------------------------------

#: Whole days before the newest game that are not learned from.
DAYS_AHEAD = 6


def white_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The opening of every timed game by the account that played White: ``name, eco, end_time, cut``.

    ``cut`` is midnight UTC, ``DAYS_AHEAD`` days before the day of the newest game.
    """
    games = timed_games(spark, tables_dir)
    day = 86_400
    newest = TableSource(spark, tables_dir).table("blitz_games").select(F.max(F.unix_seconds("end_time"))).scalar()
    cut = F.timestamp_seconds((F.floor(newest / day) - DAYS_AHEAD) * day)
    sides = games.select(player_key("white.username").alias("name"), opening_name(url_tail("eco")).alias("eco"), "end_time", cut.alias("cut"))
    return sides.where("name is not null and eco <> ''")


def opening_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five openings that each account hasn't played as White but is likely to take up."""
    checkpoint_root(spark)
    before = white_openings(spark, tables_dir).where("end_time < cut")
    return likely_next(before.groupBy("name", "eco").agg(F.count(F.lit(1)).alias("games")))
