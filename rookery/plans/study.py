"""The whole study as one job: stored API documents to games and profiles files,
from these to the seven analyses, and from their results to the chart series. And
all that the documents tell of each account, as one record."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.columns import DRAW_WORDS, game_points, opening_name, player_key, url_tail
from rookery.operators.crawl import PROFILE_COLUMNS, Crawl, first_seen, walk, wanted_documents
from rookery.plans.crawl import CRAWL_GAME_PATHS_DEDUP_SQL, FIRST_SEEN_PROFILES_SQL, GAMES_WITH_KNOWN_PLAYERS_SQL, PROFILE_DECODE_SQL
from rookery.plans.reports import REPORT_CHART_SERIES_SQL, chart_series, run_reports
from rookery.sources.dataset import write_dataset
from rookery.sources.results import publish, write_result
from rookery.sources.tables import TableSource
from rookery.sources.workspace import work_dir

CRAWL_TO_CHARTS_SQL = f"""WITH matches AS (SELECT white, black, eco, pgn FROM ({GAMES_WITH_KNOWN_PLAYERS_SQL})),
players AS (SELECT {", ".join(PROFILE_COLUMNS)} FROM ({FIRST_SEEN_PROFILES_SQL}))
{REPORT_CHART_SERIES_SQL}"""


def charts_of_crawl(crawl: Crawl, titles: DataFrame, output_dir: str) -> DataFrame:
    """Export a crawl, run the reports over the exported files and chart them.

    Writes ``dataset`` (every kept game path and each player's first profile),
    ``rejected`` (wanted documents that could not be used) and the results q1 to
    q7 under ``output_dir``. A rerun writes new versions, which readers take.
    """
    kept = crawl.kept_game_paths()
    dataset = f"{output_dir}/dataset/version={time.time_ns():020d}"
    games, players = f"{dataset}/games", f"{dataset}/players"
    write_dataset(kept, first_seen(kept, crawl.profiles).select(*PROFILE_COLUMNS), games, players)
    rejected = wanted_documents(crawl, titles).where(F.col("reason").isNotNull())
    write_result(rejected.select("url", "stage", "reason"), f"{output_dir}/rejected", mode="replace", single_file=False)
    run_reports(titles.sparkSession, games, players, output_dir)
    return chart_series(titles.sparkSession, output_dir)


def crawl_to_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of everything that the stored documents tell."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    return charts_of_crawl(crawl, src.titles(), work_dir(spark, "study"))


PLAYER_DOSSIERS_SQL = rf"""WITH games AS ({CRAWL_GAME_PATHS_DEDUP_SQL}), profiles AS ({PROFILE_DECODE_SQL}),
sides AS (SELECT host, eco, white AS own, black AS other FROM games UNION ALL SELECT host, eco, black, white FROM games),
seen AS (SELECT host, lower(struct_extract(own, 'username')) AS name, lower(struct_extract(other, 'username')) AS opponent,
                regexp_extract(regexp_extract(eco, '[^/]*$'), '^([^0-9]*)', 1) AS eco,
                CASE WHEN struct_extract(own, 'result') = 'win' THEN 1.0
                     WHEN struct_extract(own, 'result') IN ({", ".join(f"'{w}'" for w in DRAW_WORDS)}) THEN 0.5 ELSE 0.0 END::DOUBLE AS points FROM sides),
totals AS (SELECT host, name, count(*) AS games, sum(points) AS points FROM seen GROUP BY host, name),
by_opening AS (SELECT host, name, eco, count(*) AS games FROM seen GROUP BY ALL),
by_opponent AS (SELECT host, name, opponent, count(*) AS games, sum(points) AS points FROM seen GROUP BY ALL),
openings AS (SELECT host, name, list(struct_pack(eco := eco, games := games) ORDER BY games DESC, eco NULLS LAST) AS openings FROM by_opening GROUP BY host, name),
opponents AS (SELECT host, name, list(struct_pack(name := opponent, games := games, points := points) ORDER BY games DESC, opponent NULLS LAST) AS opponents
              FROM by_opponent GROUP BY host, name)
SELECT t.host, t.name, title, status, regexp_extract(country, '[^/]*$') AS country, followers, joined, t.games, t.points, openings, opponents
FROM totals t JOIN openings o ON o.host = t.host AND o.name = t.name JOIN opponents p ON p.host = t.host AND p.name = t.name
LEFT JOIN profiles ON url = t.host || '/player/' || t.name"""


def _most_first(rows: Column, name: str) -> Column:
    """Rows with the most games first, equal ones by name, a null name last."""
    keyed = F.transform(rows, lambda r: F.struct((-r["games"]).alias("games"), r[name].isNull().alias("unnamed"), r[name].alias("name"), r.alias("row")))
    return F.transform(F.array_sort(keyed), lambda k: k["row"])


def dossiers(crawl: Crawl) -> DataFrame:
    """One record per host and account of the reached games: profile, results, openings, opponents.

    Games are summed per opening and opponent first, so what is brought together for a
    busy account is its different openings and opponents, not its games.
    """
    side = lambda own, other: F.struct(
        player_key(f"{own}.username").alias("name"), player_key(f"{other}.username").alias("opponent"), game_points(F.col(f"{own}.result")).alias("points")
    )
    seen = crawl.first_game_paths().select("host", opening_name(url_tail("eco")).alias("eco"), F.inline(F.array(side("white", "black"), side("black", "white"))))
    sums = [F.sum("games").alias("games"), F.sum("points").alias("points")]
    met = seen.where("name is not null").groupBy("host", "name", "opponent", "eco").agg(F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"))
    met = met.checkpoint(eager=True)
    openings = met.groupBy("host", "name", "eco").agg(*sums).groupBy("host", "name").agg(
        *sums, _most_first(F.collect_list(F.struct("eco", "games")), "eco").alias("openings")
    )
    opponents = met.groupBy("host", "name", "opponent").agg(*sums).groupBy("host", "name").agg(
        _most_first(F.collect_list(F.struct(F.col("opponent").alias("name"), "games", "points")), "name").alias("opponents")
    )
    profiles = crawl.profiles.select("url", "title", "status", url_tail("country").alias("country"), "followers", "joined")
    records = openings.join(opponents, ["host", "name"]).withColumn("url", F.concat("host", F.lit("/player/"), "name"))
    return records.join(profiles, "url", "left").select(
        "host", "name", "title", "status", "country", "followers", "joined", "games", "points", "openings", "opponents"
    )


def player_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All that the stored documents tell of each account, also written as JSON documents.

    The wanted documents that could not be used are written beside them.
    """
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    rejected = wanted_documents(crawl, src.titles()).where("reason is not null").select("url", "stage", "reason")
    publish(rejected, "player-dossiers-rejected", single_file=False)
    return publish(dossiers(crawl), "player-dossiers", single_file=False)
