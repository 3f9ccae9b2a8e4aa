"""Analyses of single moves: how long players think, and which opening the moves
of a game without an opening name belong to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.columns import opening_name, url_tail
from rookery.operators.skew import balanced_join
from rookery.plans.explore import _TAG_LINES, FIRST_PLIES, game_moves, leading_tags
from rookery.sources.tables import TableSource
from rookery.sources.workspace import checkpoint_root

# --- Thinking time ----------------------------------------------------------------------

_CLOCK = r"[0-9]+:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
# A whole comment; the group is the last clock in it, if there is one.
_COMMENT_WITH_CLOCK = rf"\{{(?:[^}}]*\[%clk ({_CLOCK})\])?[^}}]*\}}"
_TIME_CONTROL = r'(?:^|[\r\n])\[TimeControl "([^"\r\n]*)"\]'


def move_clocks(pgn: Column) -> Column:
    """Seconds left on the mover's clock after each move of a game text, null where none is noted."""
    # Comments become tokens "{}<clock>", which no other text can look like, and are then put right after their move.
    tokens = F.array_join(F.filter(game_moves(pgn, _COMMENT_WITH_CLOCK, r" {}$1 "), lambda t: t != "{}"), " ")
    moves = F.filter(F.split(F.regexp_replace(tokens, r" \{\}", "{}"), " "), lambda t: (t != "") & ~t.startswith("{}"))
    part = lambda move, at: F.regexp_extract(move, r"\{\}([0-9]+):([0-9]+):([0-9.]+)$", at).try_cast("double")
    return F.transform(moves, lambda m: part(m, 1) * 3600 + part(m, 2) * 60 + part(m, 3))


THINKING_TIME_SQL = rf"""WITH games AS (SELECT row_number() OVER () AS game, pgn, regexp_extract(pgn, '{_TAG_LINES}') AS tags FROM matches WHERE pgn IS NOT NULL),
controls AS (SELECT *, regexp_extract_all(tags, '{_TIME_CONTROL}', 1)[1] AS time_control FROM games),
parts AS (SELECT game, time_control, unnest(regexp_extract_all(regexp_replace(pgn, '{_TAG_LINES}', ''), '\{{[^}}]*\}}|[^ \t\r\n{{]+')) AS part,
          generate_subscripts(regexp_extract_all(regexp_replace(pgn, '{_TAG_LINES}', ''), '\{{[^}}]*\}}|[^ \t\r\n{{]+'), 1) AS i FROM controls),
tokens AS (SELECT *, part NOT LIKE '{{%' AND regexp_replace(part, '^[0-9]+\.+', '') NOT IN ('', '1-0', '0-1', '1/2-1/2', '*') AS is_move,
           regexp_extract_all(part, '\[%clk ({_CLOCK})\]', 1)[-1] AS clock FROM parts),
plies AS (SELECT *, sum(is_move::INT) OVER (PARTITION BY game ORDER BY i) AS ply FROM tokens),
clocks AS (SELECT game, time_control, ply, string_split(arg_max(clock, i) FILTER (WHERE part LIKE '{{%' AND clock IS NOT NULL), ':') AS c
           FROM plies WHERE ply > 0 GROUP BY ALL),
seconds AS (SELECT game, time_control, ply, c[1]::DOUBLE * 3600 + c[2]::DOUBLE * 60 + c[3]::DOUBLE AS s FROM clocks),
spent AS (SELECT a.time_control, a.ply, b.s - a.s + coalesce(try_cast(regexp_extract(a.time_control, '\+([0-9]+)', 1) AS BIGINT), 0) AS t
          FROM seconds a JOIN seconds b ON a.game = b.game AND b.ply = a.ply - 2)
SELECT time_control, CASE WHEN ply % 2 = 1 THEN 'white' ELSE 'black' END AS side, CAST((ply + 1) // 2 AS INTEGER) AS move,
       count(*) AS moves, avg(t) AS mean_seconds, max(t) AS longest_seconds
FROM spent WHERE t IS NOT NULL GROUP BY ALL"""


def time_per_move(matches: DataFrame) -> DataFrame:
    """Mean and longest time that each side spent on its n-th move, per time control.

    The time is what the mover's clock lost since their move before, plus the
    increment. Moves where either clock is not noted are left out. All is worked out within
    each game's row, so only sums per time control, side and move are shuffled.
    """
    control = F.get(F.regexp_extract_all(leading_tags(F.col("pgn")), F.lit(_TIME_CONTROL), F.lit(1)), F.lit(0))
    games = matches.where(F.col("pgn").contains("[%clk ")).select(control.alias("time_control"), move_clocks(F.col("pgn")).alias("clocks"))
    increment = F.coalesce(F.regexp_extract("time_control", r"\+([0-9]+)", 1).try_cast("bigint"), F.lit(0))
    spent = F.transform("clocks", lambda left, i: F.get("clocks", i - 2) - left + increment)
    moves = games.select("time_control", F.posexplode(spent).alias("ply", "seconds")).where("seconds is not null")
    side = F.when(F.col("ply") % 2 == 0, "white").otherwise("black")
    return moves.groupBy("time_control", side.alias("side"), (F.floor(F.col("ply") / 2) + 1).cast("int").alias("move")).agg(
        F.count(F.lit(1)).alias("moves"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("longest_seconds")
    )


def thinking_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long players think at each move, by time control."""
    return time_per_move(TableSource(spark, tables_dir).matches())


# --- Openings of games without a name ---------------------------------------------------------

MISSING_OPENINGS_SQL = rf"""WITH games AS (
    SELECT list_filter(list_transform(regexp_split_to_array(
               regexp_replace(regexp_replace(pgn, '{_TAG_LINES}', ''), '\{{[^}}]*\}}', ' ', 'g'), '[ \t\r\n]+'),
               lambda t: regexp_replace(t, '^[0-9]+\.+', '')), lambda t: t NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')) AS moves,
           nullif(regexp_extract(regexp_extract(eco, '[^/]*$'), '^([^0-9]*)', 1), '') AS eco
    FROM matches WHERE pgn IS NOT NULL),
starts AS (SELECT array_to_string(moves[1:ply], ' ') AS line, eco, count(*) AS n
           FROM (SELECT moves, eco, unnest(range(1, len(moves) + 1)) AS ply FROM games WHERE eco IS NOT NULL) GROUP BY ALL),
names AS (SELECT line, first(eco ORDER BY n DESC, eco) AS eco FROM starts GROUP BY line),
unnamed AS (SELECT moves, count(*) AS games FROM games WHERE eco IS NULL AND len(moves) > 0 GROUP BY moves),
tried AS (SELECT moves, games, unnest(range(1, len(moves) + 1)) AS ply FROM unnamed),
found AS (SELECT moves, max(ply) AS ply, arg_max(eco, ply) AS eco FROM tried JOIN names ON line = array_to_string(moves[1:ply], ' ') GROUP BY moves)
SELECT array_to_string(moves, ' ') AS moves, games, CAST(coalesce(ply, 0) AS INTEGER) AS ply, eco FROM unnamed LEFT JOIN found USING (moves)"""


def line_digest(text: Column) -> Column:
    """128 bits that stand for a text, so that long lines are neither shuffled nor compared."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _starts(lines: DataFrame, after: int, upto: int) -> DataFrame:
    """Lines once for each start longer than ``after`` and up to ``upto`` moves: ``ply`` and ``start``, its digest."""
    plies = F.sequence(F.lit(after + 1), F.least(F.col("length"), F.lit(upto)))
    longer = lines.where(F.col("length") > after).withColumn("ply", F.explode(plies))
    return longer.withColumn("start", line_digest(F.call_function("substring_index", F.col("line"), F.lit(" "), F.col("ply"))))


def longest_shared(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``id, ply, start``: the longest start of each asked line with which a known line starts too.

    Starts grow fourfold in length with each pass, and only lines whose start was met on the
    other side go on, so the many moves after games part ways are never compared.
    """
    found, reached = [], 0
    while True:
        last = max(FIRST_PLIES, 4 * reached)
        there = _starts(known, reached, last).select(F.col("start").alias("known")).distinct().checkpoint(eager=True)
        met = balanced_join(_starts(asked, reached, last).select("id", "ply", "start"), there, "start", "known")
        found.append(met.groupBy("id").agg(F.max(F.struct("ply", "start")).alias("best")).select("id", "best.*").checkpoint(eager=True))
        on = found[-1].where(F.col("ply") == last)
        if on.isEmpty():
            break
        asked = asked.join(on.select("id"), "id", "left_semi").checkpoint(eager=True)
        shared = on.select(F.col("start").alias("shared")).distinct()
        known = balanced_join(_starts(known, last - 1, last), shared, "start", "shared", "left_semi").select("id", "line", "length").checkpoint(eager=True)
        reached = last
    best = reduce(DataFrame.unionByName, found).groupBy("id").agg(F.max(F.struct("ply", "start")).alias("best"))
    return best.select("id", "best.*").checkpoint(eager=True)


def name_by_moves(matches: DataFrame) -> DataFrame:
    """The opening of each unnamed move sequence, by the named games that began alike.

    Of the named games that share its longest possible start, the most frequent
    name is taken (ties: the smallest). Starts are compared between distinct lines; names
    are then counted for the longest shared starts alone.
    """
    checkpoint_root(matches.sparkSession)
    name = opening_name(url_tail("eco"))
    games = matches.select(game_moves(F.col("pgn")).alias("moves"), F.when(name != "", name).alias("eco"))
    games = games.select(F.array_join("moves", " ").alias("line"), F.size("moves").alias("length"), "eco")
    games = games.groupBy("line", "length", "eco").agg(F.count(F.lit(1)).alias("games"))
    games = games.withColumn("id", line_digest(F.col("line"))).checkpoint(eager=True).where("length > 0")
    unnamed, named = games.where("eco is null"), games.where("eco is not null")
    lines = named.groupBy("id").agg(F.first("line").alias("line"), F.first("length").alias("length")).checkpoint(eager=True)
    best = longest_shared(unnamed.select("id", "line", "length"), lines)
    wanted = best.select(F.col("start").alias("wanted")).distinct().checkpoint(eager=True)
    longest = best.select(F.coalesce(F.max("ply"), F.lit(0))).first()[0]
    begun = balanced_join(_starts(lines, 0, longest).select("id", "start"), wanted, "start", "wanted", "left_semi")
    counts = named.select("id", "eco", "games").join(begun, "id").groupBy("start", "eco").agg(F.sum("games").alias("n"))
    names = counts.groupBy("start").agg(F.min(F.struct(-F.col("n"), "eco")).alias("top")).select("start", "top.eco")
    named_best = best.join(names, "start").select("id", "ply", F.col("eco").alias("opening"))
    return unnamed.join(named_best, "id", "left").select(
        F.col("line").alias("moves"), "games", F.coalesce("ply", F.lit(0)).alias("ply"), F.col("opening").alias("eco")
    )


def missing_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An opening name for the games that lack one, from named games with the same first moves."""
    return name_by_moves(TableSource(spark, tables_dir).matches())
