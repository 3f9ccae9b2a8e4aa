"""The report job (seven analyses written as JSON Lines result folders) and the
chart job (bar and pie series read back from those folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.columns import chart_label
from rookery.operators.edges import to_edges, to_vertices
from rookery.operators.graph import Graph
from rookery.plans.analyses import (
    BLACK_GAME_RANKING_SQL,
    COUNTRY_MATCHUPS_SQL,
    FOLLOWER_RANKING_SQL,
    OUTCOME_SHARES_SQL,
    PLAYER_PAGERANK_SQL,
    SICILIAN_OPENING_COUNTS_SQL,
    WHITE_GAME_RANKING_SQL,
    WHITE_JOIN_COHORTS_SQL,
    country_matchups_of,
    degree_rankings,
    follower_ranking_of,
    opening_counts,
    outcome_shares_of,
    player_importance,
    white_cohorts,
)
from rookery.sources.results import read_result, write_result
from rookery.sources.tables import read_matches, read_players
from rookery.sources.workspace import work_dir

REPORT_SCHEMA = "result string, content string, rows bigint"


def run_reports(
    spark: SparkSession,
    matches_path: str,
    players_path: str,
    output_dir: str,
    sicilian_text: str = "Sicilian",
    folders: set[str] | None = None,
) -> DataFrame:
    """Read games and profiles with declared schemas and write folders q1 to q7.

    q1 opening counts, q2 follower ranking, q3 country matchups, q4 White
    registration cohorts, q5 games as Black then (appended) games as White,
    q6 PageRank, q7 outcome shares. Sorted results are written as one file in
    sort order; the unsorted q3, which grows with the games, is written in
    parallel. A rerun into the same ``output_dir`` replaces every result. The two inputs are persisted
    for the run and released afterwards. ``folders`` limits the run to some of
    the results. Returns one row per written file.
    """
    matches = read_matches(spark, matches_path)
    players = read_players(spark, players_path)
    edges = to_edges(matches).drop("pgn", "final_result").persist()
    vertices = to_vertices(players).persist()
    g = Graph(vertices, edges)
    try:
        plan = [
            ("q1", "sicilian_opening_counts", lambda: opening_counts(g, sicilian_text), "replace", True),
            ("q2", "follower_ranking", lambda: follower_ranking_of(g), "replace", True),
            ("q3", "country_matchups", lambda: country_matchups_of(g), "replace", False),
            ("q4", "white_join_cohorts", lambda: white_cohorts(g), "replace", True),
            ("q5", "black_game_ranking", lambda: degree_rankings(g)[0], "replace", True),
            ("q5", "white_game_ranking", lambda: degree_rankings(g)[1], "append", True),
            ("q6", "player_pagerank", lambda: player_importance(g), "replace", True),
            ("q7", "outcome_shares", lambda: outcome_shares_of(g), "replace", True),
        ]
        rows = []
        for folder, content, build, mode, single in plan:
            if folders is not None and folder not in folders:
                continue
            df = build().persist()
            rows.append((folder, content, df.count()))  # first, in parallel: a single file is written by one task
            write_result(df, f"{output_dir}/{folder}", mode=mode, single_file=single)
            df.unpersist()
    finally:
        edges.unpersist()
        vertices.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


GAME_GRAPH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{folder}' AS result, '{content}' AS content, (SELECT count(*) FROM ({sql})) AS rows"
    for folder, content, sql in [
        ("q1", "sicilian_opening_counts", SICILIAN_OPENING_COUNTS_SQL),
        ("q2", "follower_ranking", FOLLOWER_RANKING_SQL),
        ("q3", "country_matchups", COUNTRY_MATCHUPS_SQL),
        ("q4", "white_join_cohorts", WHITE_JOIN_COHORTS_SQL),
        ("q5", "black_game_ranking", BLACK_GAME_RANKING_SQL),
        ("q5", "white_game_ranking", WHITE_GAME_RANKING_SQL),
        ("q6", "player_pagerank", PLAYER_PAGERANK_SQL),
        ("q7", "outcome_shares", OUTCOME_SHARES_SQL),
    ]
)


def game_graph_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report job over a tables folder, writing under the shared checkpoint folder."""
    from rookery.sources.tables import TableSource

    src = TableSource(spark, tables_dir)
    return run_reports(spark, src.path("matches"), src.path("players"), work_dir(spark, "reports"))


# --- Chart series ---------------------------------------------------------------------


def without_cut_labels(series: DataFrame) -> DataFrame:
    """Drops whole rows whose label ends in '-' (a name cut before a move list)."""
    return series.where(~F.col("label").endswith("-"))


def opening_series(q1: DataFrame) -> DataFrame:
    """Bar data: cleaned opening labels with counts; labels ending in '-' drop whole."""
    return without_cut_labels(q1.select(chart_label("eco").alias("label"), F.col("count").alias("value")))


def cohort_series(q4: DataFrame) -> DataFrame:
    """Bar data: registration year with its count of White players."""
    return q4.select(F.col("date").cast("bigint").alias("label"), F.col("count").alias("value"))


def outcome_series(q7: DataFrame) -> DataFrame:
    """Pie data: cleaned result label with its share, kept as a fraction."""
    return q7.select(chart_label("result").alias("label"), F.col("percentage").alias("value"))


def chart_series(spark: SparkSession, output_dir: str) -> DataFrame:
    """The three series read back from result folders q1, q4 and q7 as one table."""
    q1 = read_result(spark, f"{output_dir}/q1", schemas.OPENING_COUNTS)
    q4 = read_result(spark, f"{output_dir}/q4", schemas.COHORTS)
    q7 = read_result(spark, f"{output_dir}/q7", schemas.OUTCOME_SHARES)
    parts = [
        opening_series(q1).select(F.lit("openings").alias("series"), "label", F.col("value").cast("double")),
        cohort_series(q4).select(F.lit("cohorts").alias("series"), F.col("label").cast("string"), F.col("value").cast("double")),
        outcome_series(q7).select(F.lit("outcomes").alias("series"), "label", F.col("value").cast("double")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


OPENING_BAR_SERIES_SQL = f"""SELECT label, count AS value FROM (
    SELECT translate(eco, '[].', '') AS label, count FROM ({SICILIAN_OPENING_COUNTS_SQL}))
WHERE NOT suffix(label, '-')"""


def opening_bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rookery.plans.analyses import load_graph

    return opening_series(opening_counts(load_graph(spark, tables_dir))).orderBy(
        F.desc("value"), F.asc("label")
    )


COHORT_BAR_SERIES_SQL = f"""SELECT CAST(date AS BIGINT) AS label, count AS value FROM ({WHITE_JOIN_COHORTS_SQL})"""


def cohort_bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rookery.plans.analyses import load_graph

    return cohort_series(white_cohorts(load_graph(spark, tables_dir))).orderBy("label")


OUTCOME_PIE_SERIES_SQL = f"""SELECT translate(result, '[].', '') AS label, percentage AS value
FROM ({OUTCOME_SHARES_SQL})"""


def outcome_pie_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from rookery.plans.analyses import load_graph

    return outcome_series(outcome_shares_of(load_graph(spark, tables_dir)))


REPORT_CHART_SERIES_SQL = f"""SELECT 'openings' AS series, label, CAST(value AS DOUBLE) AS value FROM ({OPENING_BAR_SERIES_SQL})
UNION ALL SELECT 'cohorts', CAST(label AS VARCHAR), CAST(value AS DOUBLE) FROM ({COHORT_BAR_SERIES_SQL})
UNION ALL SELECT 'outcomes', label, value FROM ({OUTCOME_PIE_SERIES_SQL})"""


def report_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the opening, cohort and outcome results, then build the chart
    series from the written files."""
    from rookery.sources.tables import TableSource

    src = TableSource(spark, tables_dir)
    out = work_dir(spark, "charts")
    run_reports(spark, src.path("matches"), src.path("players"), out, folders={"q1", "q4", "q7"})
    return chart_series(spark, out)
