"""Analyses of how games begin and of who plays whom: an opening explorer from
the move texts, and how closely knit each account's circle of opponents is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.columns import player_key
from rookery.operators.circles import core_numbers, reach
from rookery.operators.edges import is_win, to_edges
from rookery.operators.graph import undirected_pairs
from rookery.operators.skew import balanced_join
from rookery.plans.sql import EDGES_CTE
from rookery.sources.tables import TableSource
from rookery.sources.workspace import checkpoint_root

#: A line is reported when at least one game in so many starts with it.
GAMES_PER_LINE = 1000
#: Moves of the lines that the first pass over the games counts; each pass doubles them.
FIRST_PLIES = 8

# Leading lines of a game text that are blank or tags.
_TAG_LINES = r"^(?:[ \t]*(?:\r\n|\r|\n)|\[[^\r\n]*(?:\r\n|\r|\n|$))+"
# Java keeps every repeat of a plain group on its stack; a possessive one takes any number of lines.
_ALL_TAG_LINES = _TAG_LINES + "+"
_RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def leading_tags(pgn: Column) -> Column:
    """The tag lines that a game text begins with."""
    return F.regexp_extract(pgn, _ALL_TAG_LINES, 0)


def game_moves(pgn: Column, comment: str = r"\{[^}]*\}", in_its_place: str = " ") -> Column:
    """The moves of a game text as written, without tags, comments, move numbers and result."""
    text = F.regexp_replace(F.regexp_replace(pgn, _ALL_TAG_LINES, ""), comment, in_its_place)
    # Move numbers go from the whole text at once, which is faster than move by move.
    tokens = F.split(F.regexp_replace(text, r"(?<![^ \t\r\n])[0-9]++\.++", ""), r"[ \t\r\n]+")
    return F.filter(tokens, lambda t: ~t.isin("", *_RESULTS))


OPENING_LINE_TREE_SQL = rf"""WITH games AS (
    SELECT list_filter(list_transform(regexp_split_to_array(
               regexp_replace(regexp_replace(pgn, '{_TAG_LINES}', ''), '\{{[^}}]*\}}', ' ', 'g'), '[ \t\r\n]+'),
               lambda t: regexp_replace(t, '^[0-9]+\.+', '')), lambda t: t NOT IN ('', '1-0', '0-1', '1/2-1/2', '*')) AS moves,
           struct_extract(white, 'result') AS w, struct_extract(black, 'result') AS b
    FROM matches WHERE pgn IS NOT NULL),
starts AS (SELECT moves, w, b, unnest(range(1, len(moves) + 1)) AS ply FROM games)
SELECT array_to_string(moves[1:ply], ' ') AS line, CAST(ply AS INTEGER) AS ply, count(*) AS games,
       count(*) FILTER (WHERE w = 'win') AS white_wins, count(*) FILTER (WHERE b = 'win') AS black_wins
FROM starts GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM games WHERE len(moves) > 0)"""


def opening_lines(matches: DataFrame, games_per_line: int = GAMES_PER_LINE) -> DataFrame:
    """Every sequence of first moves that enough games start with, and its results.

    A line can only be common if all its shorter starts are, so lines double
    in length with each pass and only games on a common line go on. Games of equal
    moves are one row with a count. Games on different
    lines of one length are different games: a length has at most
    ``games_per_line`` common lines, which are broadcast.
    """
    checkpoint_root(matches.sparkSession)
    games = matches.select(game_moves(F.col("pgn")).alias("moves"), is_win("white.result").alias("white"), is_win("black.result").alias("black"))
    games = games.groupBy("moves").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("white").alias("white"), F.count_if("black").alias("black")
    ).checkpoint(eager=True)
    games = games.where(F.size("moves") > 0)  # only now: pushed below the checkpoint, it would parse every text twice
    total = games.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    start = lambda ply: F.array_join(F.slice("moves", F.lit(1), ply), " ")
    found, live, reached = [], games, 0
    while True:
        last = max(FIRST_PLIES, 2 * reached)
        plies = F.sequence(F.lit(reached + 1), F.least(F.size("moves"), F.lit(last)))
        grown = live.where(F.size("moves") > reached).select("n", "white", "black", "moves", F.explode(plies).alias("ply"))
        counts = grown.groupBy(start(F.col("ply")).alias("line"), "ply").agg(
            F.sum("n").alias("games"), F.sum("white").alias("white_wins"), F.sum("black").alias("black_wins")
        )
        found.append(counts.where(F.col("games") * games_per_line >= total).checkpoint(eager=True))
        longest = found[-1].where(F.col("ply") == last).select(F.col("line").alias("common"))
        if longest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        live = games.where(F.size("moves") > last).join(F.broadcast(longest), start(F.lit(last)) == F.col("common"), "left_semi")
        reached = last


def opening_line_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening explorer: lines that at least a thousandth of all games start with."""
    return opening_lines(TableSource(spark, tables_dir).matches())


OPPONENT_TRIANGLES_SQL = f"""WITH {EDGES_CTE},
nodes AS (SELECT src AS name FROM edges WHERE src IS NOT NULL UNION SELECT dst FROM edges WHERE dst IS NOT NULL),
adj AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degree AS (SELECT u AS name, count(*) AS d FROM adj GROUP BY u),
trios AS (SELECT a.u AS name, count(*) AS t FROM adj a JOIN adj b ON a.u = b.u AND a.v < b.v JOIN adj c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT name, coalesce(d, 0) AS opponents, coalesce(t, 0) AS triangles,
       CASE WHEN d >= 2 THEN coalesce(t, 0) / (d * (d - 1) / 2) END AS clustering
FROM nodes LEFT JOIN degree USING (name) LEFT JOIN trios USING (name)"""


def count_triangles(edges: DataFrame) -> DataFrame:
    """Per name of ``src`` and ``dst``: opponents, trios it is part of, clustering.

    Each link points from the account with fewer opponents to the one with more,
    so even the busiest account has at most about the square root of twice the
    links going out, and a trio is found once, from its least busy member.
    """
    checkpoint_root(edges.sparkSession)
    each = lambda *names: F.explode(F.array(*names)).alias("name")
    nodes = edges.select(each("src", "dst")).where("name is not null").distinct()
    pairs = undirected_pairs(edges).checkpoint(eager=True)
    degrees = pairs.select(each("lo", "hi")).groupBy("name").agg(F.count(F.lit(1)).alias("opponents")).checkpoint(eager=True)
    rank = lambda side: degrees.select(F.col("name").alias(f"{side}_name"), F.struct("opponents", "name").alias(f"{side}_rank"))
    ranked = balanced_join(balanced_join(pairs, rank("lo"), "lo", "lo_name"), rank("hi"), "hi", "hi_name")
    less, more = F.least("lo_rank", "hi_rank"), F.greatest("lo_rank", "hi_rank")
    links = ranked.select(less["name"].alias("a"), more.alias("b")).checkpoint(eager=True)
    wedges = links.join(links.select("a", F.col("b").alias("c")), "a").where(F.col("b") < F.col("c"))
    closing = links.select(F.col("a").alias("from"), F.col("b.name").alias("to"))
    trios = wedges.select("a", F.col("b.name").alias("from"), F.col("c.name").alias("to")).join(closing, ["from", "to"])
    triangles = trios.select(each("a", "from", "to")).groupBy("name").agg(F.count(F.lit(1)).alias("triangles"))
    out = nodes.join(degrees, "name", "left").join(triangles, "name", "left").na.fill(0, ["opponents", "triangles"])
    possible = F.col("opponents") * (F.col("opponents") - 1) / 2
    return out.select("name", "opponents", "triangles", F.when(F.col("opponents") >= 2, F.col("triangles") / possible).alias("clustering"))


def opponent_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely knit each account's circle is: trios who have all played each other."""
    games = TableSource(spark, tables_dir).matches()
    return count_triangles(games.select(player_key("white.username").alias("src"), player_key("black.username").alias("dst")))


# --- The network of opponents -----------------------------------------------------------


def player_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each account sits in the dense core of the playing network."""
    return core_numbers(to_edges(TableSource(spark, tables_dir).matches()).select("src", "dst"))


def player_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many accounts each account reaches within one to four games."""
    return reach(to_edges(TableSource(spark, tables_dir).matches()).select("src", "dst"))
