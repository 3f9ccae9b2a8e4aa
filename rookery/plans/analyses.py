"""The seven graph analyses of the report job and the analyses built beside them.

Each job takes the session and a folder of tables (``matches``, ``players``) and
returns a DataFrame; nothing is collected. Each ``*_SQL`` constant is the same
query in DuckDB SQL, used by the tests as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.columns import DRAW_WORDS, join_year
from rookery.operators.edges import (
    count_by,
    is_win,
    joined_before,
    max_per_key,
    outcome_pairs,
    ranked,
    share_of_total,
    side_appearances,
    to_edges,
    to_vertices,
    with_countries,
    with_opening,
    without_self_play,
)
from rookery.operators.graph import Graph, in_degrees, out_degrees, page_rank, triplets
from rookery.operators.skew import balanced_join
from rookery.plans.sql import EDGES_CTE, GRAPH_CTES, VERTICES_CTE
from rookery.sources.results import publish
from rookery.sources.tables import TableSource
from rookery.sources.workspace import work_dir

COHORT_CUTOFF = "2015-09-12 00:00:00"


def load_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The player graph of a tables folder."""
    src = TableSource(spark, tables_dir)
    return Graph(to_vertices(src.players()), to_edges(src.matches()))


# --- Edges and vertices -----------------------------------------------------

LOAD_MATCH_EDGES_SQL = f"""WITH {EDGES_CTE}
SELECT eco, pgn, src, w_result, dst, b_result, final_result FROM edges"""


def load_match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game line as an edge from White to Black."""
    return to_edges(TableSource(spark, tables_dir).matches())


LOAD_PLAYER_VERTICES_SQL = f"""WITH {VERTICES_CTE}
SELECT player_id, id, title, status, country, followers, is_streamer, joined FROM vertices"""


def load_player_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile row as a vertex keyed by its stored name."""
    return to_vertices(TableSource(spark, tables_dir).players())


# --- Openings -----------------------------------------------------------------

SICILIAN_OPENING_COUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT eco, count(*) AS count FROM edges WHERE contains(eco, 'Sicilian') GROUP BY eco"""


def opening_counts(g: Graph, text: str = "Sicilian") -> DataFrame:
    """Games per opening whose name holds ``text``, most played first."""
    return ranked(count_by(with_opening(g.edges.select("eco"), text), "eco"), "count", "eco")


def sicilian_opening_counts(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The opening counts of the Sicilian lines, also written to result folder q1."""
    return publish(opening_counts(load_graph(spark, tables_dir), "Sicilian"), "q1", results_dir)


OPENING_COUNTS_ALL_SQL = f"""WITH {EDGES_CTE}
SELECT eco, count(*) AS count FROM edges GROUP BY eco"""


def opening_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per opening name, every opening, null and '' included."""
    edges = load_graph(spark, tables_dir).edges
    return ranked(count_by(edges.select("eco"), "eco"), "count", "eco")


# --- Followers ------------------------------------------------------------------

FOLLOWER_RANKING_SQL = """SELECT username AS id, max(followers) AS max_followers
FROM players GROUP BY username"""


def follower_ranking_of(g: Graph) -> DataFrame:
    """Every vertex id by its highest follower count, ties by id."""
    return ranked(max_per_key(g.vertices, "id", "followers", "max_followers"), "max_followers", "id")


def follower_ranking(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The follower ranking, also written to result folder q2."""
    return publish(follower_ranking_of(load_graph(spark, tables_dir)), "q2", results_dir)


# --- Triplets and the analyses on them ----------------------------------------

GAME_TRIPLETS_SQL = f"""WITH {GRAPH_CTES}
SELECT src, dst, eco, w_result, b_result, w_player_id, w_country, w_joined, w_followers,
       b_player_id, b_country, b_joined, b_followers
FROM triplets"""

TRIPLET_COLUMNS = [
    "src", "dst", "eco", "w_result", "b_result",
    "w_player_id", "w_country", "w_joined", "w_followers",
    "b_player_id", "b_country", "b_joined", "b_followers",
]


def game_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game with the profile rows of its White and Black player."""
    g = load_graph(spark, tables_dir)
    t = triplets(g, ["player_id", "country", "joined", "followers"], ["eco", "w_result", "b_result"])
    return t.select(*TRIPLET_COLUMNS)


COUNTRY_MATCHUPS_SQL = f"""WITH {GRAPH_CTES}
SELECT src AS w_player, w_country, dst AS b_player, b_country
FROM triplets WHERE (w_country = 'US' OR b_country = 'ES') AND src <> dst"""


def country_matchups_of(g: Graph, white: str = "US", black: str = "ES") -> DataFrame:
    """One row per game (not distinct) where White is from ``white`` or Black from ``black``."""
    t = triplets(g, ["country"], [])
    t = without_self_play(with_countries(t, white, black))
    return t.select(
        F.col("src").alias("w_player"), "w_country", F.col("dst").alias("b_player"), "b_country"
    )


def country_matchups(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The country matchups, also written to result folder q3, in parallel since they grow with the games."""
    return publish(country_matchups_of(load_graph(spark, tables_dir)), "q3", results_dir, single_file=False)


WHITE_JOIN_COHORTS_SQL = f"""WITH {GRAPH_CTES}
SELECT CAST(year(timezone('UTC', w_joined)) AS INTEGER) AS date, count(*) AS count
FROM (SELECT DISTINCT src, w_joined FROM triplets
      WHERE w_joined < TIMESTAMPTZ '2015-09-12 00:00:00+00')
GROUP BY 1"""


def white_cohorts(g: Graph, cutoff: str = COHORT_CUTOFF) -> DataFrame:
    """Distinct (White id, joined) pairs registered before ``cutoff``, per UTC year.

    Only White players with a game against a known opponent count. Instead of
    forming every triplet, the edges are reduced to the distinct White names
    with a known Black end (a balanced semi join, then distinct), and only
    those names meet the White vertex rows.
    """
    ids = g.vertices.select(F.col("id").alias("known_id")).where(F.col("known_id").isNotNull()).distinct()
    known = g.edges.select("src", "dst").where(F.col("src").isNotNull())
    known = balanced_join(known, ids, "dst", "known_id", "left_semi").select("src").distinct()
    whites = g.vertices.select(F.col("id").alias("src"), F.col("joined").alias("w_joined"))
    early = joined_before(whites.join(known, "src", "left_semi"), cutoff).distinct()
    return early.groupBy(join_year("w_joined").alias("date")).agg(F.count(F.lit(1)).alias("count"))


def white_join_cohorts(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The registration cohorts, also written to result folder q4."""
    return publish(white_cohorts(load_graph(spark, tables_dir)), "q4", results_dir)


# --- Degrees ------------------------------------------------------------------------

BLACK_GAME_RANKING_SQL = f"""WITH {EDGES_CTE}
SELECT dst AS id, CAST(count(*) AS INTEGER) AS "inDegree" FROM edges GROUP BY dst"""


def degree_rankings(g: Graph) -> tuple[DataFrame, DataFrame]:
    """Games as Black (``id, inDegree``) and as White (``id, outDegree``), most first.

    In-degree counts games as Black, since each edge runs from White to Black.
    """
    return ranked(in_degrees(g), "inDegree", "id"), ranked(out_degrees(g), "outDegree", "id")


def black_game_ranking(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Games played as Black per name, most first; starts result folder q5 anew."""
    return publish(ranked(in_degrees(load_graph(spark, tables_dir)), "inDegree", "id"), "q5", results_dir)


WHITE_GAME_RANKING_SQL = f"""WITH {EDGES_CTE}
SELECT src AS id, CAST(count(*) AS INTEGER) AS "outDegree" FROM edges GROUP BY src"""


def white_game_ranking(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Games played as White per name, most first; added to result folder q5."""
    return publish(ranked(out_degrees(load_graph(spark, tables_dir)), "outDegree", "id"), "q5", results_dir, mode="append")


PLAYER_DEGREE_SUMMARY_SQL = f"""WITH {EDGES_CTE}
SELECT id, CAST(sum(w) AS BIGINT) AS as_white, CAST(sum(b) AS BIGINT) AS as_black,
       CAST(sum(w) + sum(b) AS BIGINT) AS games
FROM (SELECT src AS id, 1 AS w, 0 AS b FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
WHERE id IS NOT NULL GROUP BY id"""


def degree_summary(edges: DataFrame) -> DataFrame:
    """Per non-null name: games as White, as Black and in total (one shuffle)."""
    a = side_appearances(edges).where(F.col("name").isNotNull())
    white = F.col("side") == "white"
    out = a.groupBy(F.col("name").alias("id")).agg(
        F.count(F.when(white, 1)).alias("as_white"),
        F.count(F.when(~white, 1)).alias("as_black"),
    )
    return out.withColumn("games", F.col("as_white") + F.col("as_black"))


def player_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return degree_summary(load_graph(spark, tables_dir).edges)


# --- PageRank -------------------------------------------------------------------------

PLAYER_PAGERANK_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{VERTICES_CTE},
v AS (SELECT DISTINCT id FROM vertices WHERE id IS NOT NULL),
e AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
w AS (SELECT src, dst, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY src) AS weight
      FROM e GROUP BY src, dst),
r(round, id, delta) AS (
    SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
    UNION ALL
    SELECT r.round + 1, w.dst, 0.85 * sum(r.delta * w.weight)
    FROM r JOIN w ON r.id = w.src
    WHERE r.delta > 0.05
    GROUP BY r.round, w.dst
),
rank AS (SELECT id, sum(delta) AS rank FROM r GROUP BY id),
scaled AS (SELECT id, rank * (SELECT count(*) FROM v) / (SELECT sum(rank) FROM rank) AS pagerank FROM rank)
SELECT d.player_id, d.id, d.title, d.status, d.country, d.followers, d.is_streamer, d.joined, s.pagerank
FROM (SELECT DISTINCT * FROM vertices WHERE id IS NOT NULL) d JOIN scaled s ON d.id = s.id"""


def player_importance(g: Graph, reset: float = 0.15, tol: float = 0.05) -> DataFrame:
    """Distinct vertex rows with the PageRank of their id, highest first."""
    ranks = page_rank(g, reset=reset, tol=tol)
    rows = g.vertices.where(F.col("id").isNotNull()).distinct()
    return ranked(rows.join(ranks, "id").select(*g.vertices.columns, "pagerank"), "pagerank", "id")


def player_pagerank(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """PageRank of every profile, also written to result folder q6."""
    return publish(player_importance(load_graph(spark, tables_dir)), "q6", results_dir)


# --- Outcomes ---------------------------------------------------------------------------

OUTCOME_SHARES_SQL = f"""WITH {EDGES_CTE}
SELECT w_result, b_result, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS percentage,
       w_result || '-' || b_result AS result
FROM edges GROUP BY w_result, b_result"""


def outcome_shares_of(g: Graph) -> DataFrame:
    """Count and share of each (w_result, b_result) pair, commonest first."""
    pairs = outcome_pairs(g.edges.select("w_result", "b_result"))
    shares = share_of_total(pairs, "count", "percentage")
    return ranked(shares.select("w_result", "b_result", "count", "percentage", "result"), "count", "result")


def outcome_shares(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The outcome shares, also written to result folder q7."""
    return publish(outcome_shares_of(load_graph(spark, tables_dir)), "q7", results_dir)


OPENING_OUTCOME_SHARES_SQL = f"""WITH {EDGES_CTE}
SELECT eco, w_result, b_result, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY eco) AS share
FROM edges GROUP BY eco, w_result, b_result"""


def opening_outcome_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each result pair within each opening name.

    The per-opening total is a window over the already aggregated counts,
    partitioned by opening, so no unpartitioned window and no extra join.
    """
    edges = load_graph(spark, tables_dir).edges
    counts = count_by(edges.select("eco", "w_result", "b_result"), "eco", "w_result", "b_result")
    per_eco = F.sum("count").over(Window.partitionBy("eco"))
    return counts.withColumn("share", F.col("count") / per_eco)


HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {EDGES_CTE}
SELECT src, dst, count(*) AS games,
       count(*) FILTER (WHERE w_result = 'win') AS white_wins,
       count(*) FILTER (WHERE b_result = 'win') AS black_wins,
       count(*) FILTER (WHERE coalesce(w_result = 'win', false) = false
                          AND coalesce(b_result = 'win', false) = false) AS other
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordered (White, Black) pair: games, White wins, Black wins, other."""
    e = load_graph(spark, tables_dir).edges
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ww, bw = is_win("w_result"), is_win("b_result")
    return e.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(ww, 1)).alias("white_wins"),
        F.count(F.when(bw, 1)).alias("black_wins"),
        F.count(F.when(~ww & ~bw, 1)).alias("other"),
    )


_DRAWS_SQL = ", ".join(f"'{w}'" for w in DRAW_WORDS)

PLAYER_RESULT_SUMMARY_SQL = f"""WITH {EDGES_CTE},
a AS (SELECT src AS name, w_result AS r FROM edges UNION ALL SELECT dst, b_result FROM edges)
SELECT name, count(*) AS games,
       count(*) FILTER (WHERE r = 'win') AS wins,
       count(*) FILTER (WHERE r IN ({_DRAWS_SQL})) AS draws,
       count(*) FILTER (WHERE r IS NOT NULL AND r <> 'win' AND r NOT IN ({_DRAWS_SQL})) AS losses,
       count(*) FILTER (WHERE r IS NULL) AS unknown
FROM a WHERE name IS NOT NULL GROUP BY name"""


def player_result_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: wins, draws, losses and unknown results over both colours."""
    a = side_appearances(load_graph(spark, tables_dir).edges).where(F.col("name").isNotNull())
    r = F.col("result")
    win = r == "win"
    draw = r.isin(*DRAW_WORDS)
    return a.groupBy("name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(win, 1)).alias("wins"),
        F.count(F.when(draw, 1)).alias("draws"),
        F.count(F.when(r.isNotNull() & ~win & ~draw, 1)).alias("losses"),
        F.count(F.when(r.isNull(), 1)).alias("unknown"),
    )


COUNTRY_PAIR_COUNTS_SQL = f"""WITH {GRAPH_CTES}
SELECT w_country, b_country, count(*) AS games, count(*) FILTER (WHERE src = dst) AS self_play
FROM triplets GROUP BY w_country, b_country"""


def _pair_counts(edges: DataFrame, **measures) -> DataFrame:
    """Edges pre-aggregated per (src, dst) before they meet the vertices."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), *[m.alias(k) for k, m in measures.items()])


def country_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile-joined games per (White country, Black country), self-play apart.

    Games are first summed per (White, Black) pair, so the vertex joins see one
    row per pair instead of one per game; triplet multiplicities are restored by
    summing the pair counts.
    """
    g = load_graph(spark, tables_dir)
    pairs = _pair_counts(g.edges)
    t = triplets(Graph(g.vertices, pairs), ["country"], ["n"])
    return t.groupBy("w_country", "b_country").agg(
        F.sum("n").alias("games"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("self_play"),
    )


TITLE_OUTCOME_SHARES_SQL = f"""WITH {GRAPH_CTES}
SELECT w_title AS title, count(*) AS games,
       count(*) FILTER (WHERE w_result = 'win') AS white_wins,
       count(*) FILTER (WHERE w_result = 'win') / count(*) AS win_share
FROM triplets GROUP BY w_title"""


def title_outcome_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of White wins by White's title over profile-joined games."""
    g = load_graph(spark, tables_dir)
    pairs = _pair_counts(g.edges, wins=F.count(F.when(is_win("w_result"), 1)))
    t = triplets(Graph(g.vertices, pairs), ["title"], ["n", "wins"])
    out = t.groupBy(F.col("w_title").alias("title")).agg(
        F.sum("n").alias("games"), F.sum("wins").alias("white_wins")
    )
    return out.withColumn("win_share", F.col("white_wins") / F.col("games"))


# --- Data quality of games and profiles -------------------------------------------------

PGN_RESULT_CONSISTENCY_SQL = f"""WITH {EDGES_CTE}
SELECT "check", count(*) AS games FROM (
    SELECT CASE
        WHEN final_result IS NULL OR final_result = '' THEN 'no_result'
        WHEN (final_result = '1-0' AND w_result = 'win')
          OR (final_result = '0-1' AND b_result = 'win')
          OR (final_result = '1/2-1/2' AND coalesce(w_result = 'win', false) = false
                                       AND coalesce(b_result = 'win', false) = false) THEN 'agree'
        ELSE 'disagree' END AS "check"
    FROM edges)
GROUP BY "check\""""


def result_check(edges: DataFrame) -> DataFrame:
    """Edges with ``check``: agree, disagree or no_result between text and words."""
    fr = F.col("final_result")
    ww, bw = is_win("w_result"), is_win("b_result")
    agree = ((fr == "1-0") & ww) | ((fr == "0-1") & bw) | ((fr == "1/2-1/2") & ~ww & ~bw)
    check = F.when(fr.isNull() | (fr == ""), "no_result").when(agree, "agree").otherwise("disagree")
    return edges.withColumn("check", check)


def pgn_result_consistency(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Games per check value (see ``result_check``). The games whose text and
    result words disagree are written to ``quarantine_dir`` as Parquet."""
    checked = result_check(load_graph(spark, tables_dir).edges)
    disagree = checked.where(F.col("check") == "disagree").drop("check")
    disagree.write.mode("errorifexists").parquet(quarantine_dir or work_dir(spark, "disagreeing-games"))
    return checked.groupBy("check").agg(F.count(F.lit(1)).alias("games"))


SELF_PLAY_GAMES_SQL = f"""WITH {EDGES_CTE}
SELECT src AS id, count(*) AS games FROM edges WHERE src = dst GROUP BY src"""


def self_play_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loops: games whose two lower-cased sides are equal, per name."""
    e = load_graph(spark, tables_dir).edges
    return e.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("games")
    )


UNKNOWN_PLAYER_GAMES_SQL = f"""WITH {EDGES_CTE},
a AS (SELECT src AS name, 1 AS w, 0 AS b FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
SELECT name, CAST(sum(w) AS BIGINT) AS as_white, CAST(sum(b) AS BIGINT) AS as_black
FROM a WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM players p WHERE p.username = a.name)
GROUP BY name"""


def unknown_player_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ends naming no vertex id, with their games per colour.

    Counted per name first, so the anti join against the vertex ids meets one
    row per name rather than one per game.
    """
    g = load_graph(spark, tables_dir)
    per_name = degree_summary(g.edges).select(F.col("id").alias("name"), "as_white", "as_black")
    ids = g.vertices.select(F.col("id").alias("name")).where(F.col("name").isNotNull()).distinct()
    return per_name.join(ids, "name", "left_anti")


CASE_CONFLICT_PROFILES_SQL = f"""WITH {EDGES_CTE},
c AS (SELECT username, min(player_id) AS player_id FROM players
      WHERE username IS NOT NULL AND username <> lower(username) GROUP BY username),
a AS (SELECT name, count(*) AS n FROM (
        SELECT src AS name FROM edges
        UNION ALL SELECT dst FROM edges WHERE dst IS DISTINCT FROM src)
      WHERE name IS NOT NULL GROUP BY name)
SELECT c.username, c.player_id, coalesce(a.n, 0) AS missed_games
FROM c LEFT JOIN a ON a.name = lower(c.username)"""


def case_conflict_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles whose stored name is not lower case, with the games they miss."""
    src = TableSource(spark, tables_dir)
    edges = to_edges(src.matches())
    names = F.array_distinct(F.array("src", "dst"))
    per_name = (
        edges.select(F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    p = src.players().where(F.col("username").isNotNull() & (F.col("username") != F.lower("username")))
    conflicts = p.groupBy("username").agg(F.min("player_id").alias("player_id"))
    conflicts = conflicts.withColumn("name", F.lower("username"))
    out = conflicts.join(per_name, "name", "left")
    return out.select("username", "player_id", F.coalesce("n", F.lit(0)).alias("missed_games"))


DUPLICATE_GAME_LINES_SQL = """SELECT white, black, eco, pgn, count(*) AS copies
FROM matches GROUP BY white, black, eco, pgn HAVING count(*) >= 2"""


def duplicate_game_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game lines that occur at least twice, with their number of copies."""
    m = TableSource(spark, tables_dir).matches()
    return (
        m.groupBy("white", "black", "eco", "pgn")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# --- Connectivity ---------------------------------------------------------------------------


_ADJACENCY_CTE = """adj AS (
    SELECT src AS u, dst AS v FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
    UNION SELECT dst, src FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"""

# Label propagation: each node keeps the smallest name that reaches it.
PLAYER_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{_ADJACENCY_CTE},
nodes AS (SELECT src AS name FROM edges WHERE src IS NOT NULL UNION SELECT dst FROM edges WHERE dst IS NOT NULL),
lab(name, comp) USING KEY (name) AS (
    SELECT name, name FROM nodes
    UNION
    SELECT a.v, min(l.comp) FROM lab l JOIN adj a ON a.u = l.name
    WHERE l.comp < (SELECT r.comp FROM recurring.lab r WHERE r.name = a.v)
    GROUP BY a.v)
SELECT name, comp AS component, count(*) OVER (PARTITION BY comp) AS size FROM lab"""


def player_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts connected by games in either direction.

    One row per name with the smallest name of its component and the
    component's size.
    """
    from rookery.operators.graph import connected_components

    return connected_components(load_graph(spark, tables_dir).edges.select("src", "dst"))


def busiest_white(edges: DataFrame) -> DataFrame:
    """The name with the most games as White (ties: smallest name), as ``name``."""
    counts = edges.where(F.col("src").isNotNull()).groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("src")).limit(1).select(F.col("src").alias("name"))


# Breadth-first search: each round adds the unreached neighbours of the last round.
OPPONENT_HOP_DISTANCE_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{_ADJACENCY_CTE},
start AS (SELECT src AS name FROM edges WHERE src IS NOT NULL GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
bfs(name, hops) USING KEY (name) AS (
    SELECT name, 0 FROM start
    UNION
    SELECT a.v, min(b.hops) + 1 FROM bfs b JOIN adj a ON a.u = b.name
    WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.name = a.v)
    GROUP BY a.v)
SELECT name, CAST(hops AS INTEGER) AS hops FROM bfs"""


def opponent_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games apart from the busiest White account, over opponents of opponents."""
    from rookery.operators.graph import hop_distance

    edges = load_graph(spark, tables_dir).edges.select("src", "dst")
    return hop_distance(edges, busiest_white(edges)).select("name", F.col("hops").cast("int"))



# --- Openings over time ---------------------------------------------------------------------

# The date tag of a game text: [Date "YYYY.MM.DD"].
DATE_TAG = r'\[Date "([0-9]{4})\.([0-9]{2})\.[0-9]{2}"\]'

_MONTH_SQL = (
    f"CASE WHEN regexp_matches(pgn, '{DATE_TAG}') THEN regexp_extract(pgn, '{DATE_TAG}', 1)"
    f" || '-' || regexp_extract(pgn, '{DATE_TAG}', 2) END"
)

OPENING_TRENDS_BY_MONTH_SQL = f"""WITH {EDGES_CTE}
SELECT {_MONTH_SQL} AS month, eco, count(*) AS games
FROM edges GROUP BY 1, 2"""


def game_month(pgn: Column) -> Column:
    """'YYYY-MM' from the game text's date tag; null when there is none."""
    year = F.regexp_extract(pgn, DATE_TAG, 1)
    month = F.regexp_extract(pgn, DATE_TAG, 2)
    return F.when(year != "", F.concat(year, F.lit("-"), month))


def opening_trends_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per opening name per month of play (from the date tag), null
    month for games without one; months ascending, commonest openings first."""
    edges = load_graph(spark, tables_dir).edges
    counts = edges.groupBy(game_month(F.col("pgn")).alias("month"), "eco").agg(F.count(F.lit(1)).alias("games"))
    return counts.orderBy(F.asc_nulls_last("month"), F.desc("games"), F.asc_nulls_last("eco"))
