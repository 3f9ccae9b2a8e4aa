"""Crawl jobs over stored API responses: document decoding, crawl paths, the
download (dataset export) job, its restart, and crawl-health reports.

Each job takes the session and a folder holding ``responses`` and ``titles``
(and ``players`` where noted) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.functions.columns import DRAW_WORDS, game_points, opening_name, url_tail
from rookery.operators.crawl import (
    GAME_FIELDS,
    PROFILE_COLUMNS,
    RETRYABLE_STATUSES,
    Crawl,
    first_seen,
    group_documents,
    group_games,
    latest_responses,
    profile_url,
    walk,
    wanted_documents,
)
from rookery.sources.dataset import write_games, write_profiles
from rookery.sources.tables import TableSource
from rookery.sources.workspace import work_dir

EXPORT_SIZE = 100


def load_crawl(spark: SparkSession, tables_dir: str, materialize: bool = False) -> Crawl:
    """The crawl over a tables folder; ``materialize`` for jobs that read it often."""
    src = TableSource(spark, tables_dir)
    return walk(src.responses(), src.titles(), materialize)


def latest_response_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetch of every url, with how often it was fetched."""
    return latest_responses(TableSource(spark, tables_dir).responses())


LATEST_RESPONSE_PER_URL_SQL = """SELECT url, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body,
       max(fetched_at) AS fetched_at, count(*) AS fetches
FROM responses GROUP BY url"""


def titled_player_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account names of every good title listing, in title and list order."""
    return load_crawl(spark, tables_dir).listing.select("host", "title", "seq", "username", "idx")


def player_tournament_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tournament URLs of every listed player, in list order."""
    t = load_crawl(spark, tables_dir).tournament_links
    return t.select("host", "title", "username", "player_idx", "idx", "tournament_url")


def tournament_round_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round URLs of every reached tournament."""
    return load_crawl(spark, tables_dir).round_links.select("tournament_url", "idx", "round_url")


def round_group_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group URLs of every reached round."""
    return load_crawl(spark, tables_dir).group_links.select("round_url", "idx", "group_url")


def group_games_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed games of every reached, fully valid group."""
    return load_crawl(spark, tables_dir).games.select("group_url", "idx", *GAME_FIELDS)


def profile_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored profile document that decodes with all required fields."""
    p = load_crawl(spark, tables_dir).profiles
    return p.select("url", *PROFILE_COLUMNS)


def crawl_game_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reached game once per path reaching it, with its position."""
    return load_crawl(spark, tables_dir).game_paths().select("host", "pos", *GAME_FIELDS)


def crawl_game_paths_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reached game once per host, at its first path."""
    return load_crawl(spark, tables_dir).first_game_paths().select("host", "group_url", "pos", *GAME_FIELDS)


def games_with_known_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled game paths whose two players both have a valid profile document."""
    return load_crawl(spark, tables_dir, True).kept_game_paths().select("host", "pos", *GAME_FIELDS)


def stop_at_missing_profile(crawl: Crawl) -> DataFrame:
    """Game paths in crawl order up to, not including, the first game of each
    host with a player lacking a profile.

    The first failing position is found per group before games meet the paths:
    the least prefix of each group joined to its failing games' indexes. Paths
    that start after it are gone before they bring in any game text.
    """
    reached = crawl.group_paths().select("host", "group_url").distinct().join(crawl.games, "group_url")
    failing = reached.select("host", "group_url", "idx").join(
        crawl.known_games(), ["host", "group_url", "idx"], "left_anti"
    )
    first = crawl.first_group_paths().join(failing, ["host", "group_url"])
    stop = first.groupBy("host").agg(F.min(F.concat("prefix", F.array("idx"))).alias("stop_pos"))
    groups = crawl.group_paths().join(stop, "host", "left")
    groups = groups.where(F.col("stop_pos").isNull() | (F.col("prefix") <= F.slice("stop_pos", 1, 5)))
    paths = groups.join(crawl.games, "group_url").withColumn("pos", F.concat("prefix", F.array("idx")))
    return paths.where(F.col("stop_pos").isNull() | (F.col("pos") < F.col("stop_pos"))).drop("stop_pos", "prefix")


def games_until_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stopping crawl: games before the first one with an unknown player."""
    return stop_at_missing_profile(load_crawl(spark, tables_dir, True)).select("host", "pos", *GAME_FIELDS)


def crawl_fanout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths, distinct titles and first position per reached game.

    Counted per group (a game is reached by exactly the paths of its group),
    then attached to the group's games, so the path fan-out is never built.
    """
    crawl = load_crawl(spark, tables_dir)
    per_group = crawl.group_paths().groupBy("group_url").agg(
        F.count(F.lit(1)).alias("paths"),
        F.count_distinct("title").alias("titles"),
        F.min("prefix").alias("prefix"),
    )
    rows = per_group.join(crawl.games.select("group_url", "idx"), "group_url")
    return rows.select("group_url", "idx", "paths", "titles", F.concat("prefix", F.array("idx")).alias("first_pos"))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wanted document that cannot be used, with its stage and reason."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    w = wanted_documents(crawl, src.titles())
    return w.where(F.col("reason").isNotNull()).select("url", "stage", "reason")


def retry_frontier(wanted: DataFrame) -> DataFrame:
    """Wanted urls never fetched, or whose latest fetch failed with a retryable status."""
    retry = F.col("last_status").isNull() | F.col("last_status").isin(*RETRYABLE_STATUSES)
    return wanted.where(retry).select(
        "url", "stage", "last_status", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )


def crawl_retry_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The urls a restarted crawl fetches next, also written for the next run."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    frontier = retry_frontier(wanted_documents(crawl, src.titles()))
    out = work_dir(spark, "retry-frontier")
    frontier.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def titled_players_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed titled accounts whose own profile document is missing, failed or invalid."""
    crawl = load_crawl(spark, tables_dir)
    listed = crawl.listing.select(
        "host", "title", "username", profile_url(F.col("host"), F.lower("username")).alias("url")
    ).distinct()
    docs = crawl.profile_docs.select("url", "status", "ok")
    rows = listed.join(docs, "url", "left")
    reason = (
        F.when(F.col("status").isNull(), "missing")
        .when(F.col("status") != 200, "http_error")
        .when(~F.col("ok"), "invalid_body")
    )
    return rows.select("host", "title", "username", reason.alias("reason")).where(F.col("reason").isNotNull())


def first_seen_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawled player's profile once, at the first kept game naming them."""
    crawl = load_crawl(spark, tables_dir, True)
    out = first_seen(crawl.kept_game_paths(), crawl.profiles)
    return out.select("host", "name", "first_pos", "side", *PROFILE_COLUMNS)


def first_kept_games(crawl: Crawl, n: int = EXPORT_SIZE, dedupe: bool = False) -> DataFrame:
    """The first ``n`` kept games by (pos, host): a distributed top-k.

    With ``dedupe`` every game counts once, at its first path. Positions alone
    decide, so only the chosen games bring their text along.
    """
    keys = ["host", "group_url", "idx"]
    paths = crawl.first_game_paths() if dedupe else crawl.game_paths()
    top = paths.select(*keys, "pos").join(crawl.known_games(), keys, "left_semi").orderBy("pos", "host").limit(n)
    chosen = top.join(crawl.games.select("group_url", "idx", *GAME_FIELDS), ["group_url", "idx"])
    return chosen.orderBy("pos", "host")


def first_games_in_crawl_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 kept games in crawl order."""
    return first_kept_games(load_crawl(spark, tables_dir, True)).select("host", "pos", *GAME_FIELDS)


def export_dataset(
    crawl: Crawl, titles: DataFrame, output_dir: str, n: int = EXPORT_SIZE, dedupe: bool = False
) -> DataFrame:
    """The download job: write the first ``n`` kept games and their players.

    Writes ``games`` (JSON Lines, absent eco omitted), ``players`` (each
    exported player's profile once, joined as epoch seconds) and ``rejected``
    (wanted documents that could not be used) under ``output_dir``. The chosen
    games are checkpointed once, so the files and the returned rows agree.
    """
    top = first_kept_games(crawl, n, dedupe)
    top = top.checkpoint(eager=True)
    write_games(top, f"{output_dir}/games")
    players = first_seen(top, crawl.profiles)
    write_profiles(players.select(*PROFILE_COLUMNS), f"{output_dir}/players")
    rejected = wanted_documents(crawl, titles).where(F.col("reason").isNotNull())
    rejected.select("url", "stage", "reason").write.mode("errorifexists").json(f"{output_dir}/rejected")
    return top


def crawl_dataset_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download job over stored responses; returns the exported games."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    top = export_dataset(crawl, src.titles(), work_dir(spark, "dataset"))
    return top.select("host", *GAME_FIELDS, "pos")


def crawl_dataset_export_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download job with repeated paths removed."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    top = export_dataset(crawl, src.titles(), work_dir(spark, "dataset"), dedupe=True)
    return top.select("host", "group_url", "pos", *GAME_FIELDS)


def resume_export(crawl: Crawl, known_names: DataFrame, output_dir: str, n: int = EXPORT_SIZE) -> DataFrame:
    """Restart of the download job: profiles of exported players not yet written.

    ``known_names`` (column ``name``, lower case) are the players already
    written. New profiles are appended to ``output_dir/players``; earlier
    files there are left as they are.
    """
    top = first_kept_games(crawl, n)
    new = first_seen(top, crawl.profiles, known_names, per_host=False)
    new = new.select(*PROFILE_COLUMNS, "first_pos").checkpoint(eager=True)
    write_profiles(new, f"{output_dir}/players", mode="append")
    return new


def resume_crawl_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resume the export given the players table as the profiles already written.

    The new profiles are appended to those under ``output_dir``, by default a new folder."""
    src = TableSource(spark, tables_dir)
    crawl = walk(src.responses(), src.titles(), materialize=True)
    known = src.players().where(F.col("username").isNotNull()).select(F.lower("username").alias("name"))
    return resume_export(crawl, known, output_dir or work_dir(spark, "dataset"))


def rating_summary(games: DataFrame) -> DataFrame:
    """Per lower-cased account: rated games, first and last rating by end time,
    lowest and highest rating.

    ``games`` are decoded group games, each counted once. Both sides are one
    generator pass; ``min_by``/``max_by`` keep one candidate per account in each
    partial aggregate, so a busy account never gathers its games in one task.
    """
    sides = F.array(
        F.struct(F.lower("white.username").alias("name"), F.col("white_rating").alias("rating"), "end_time"),
        F.struct(F.lower("black.username").alias("name"), F.col("black_rating").alias("rating"), "end_time"),
    )
    a = games.select(F.inline(sides)).where(F.col("rating").isNotNull())
    timed = F.col("end_time").isNotNull()
    order = F.struct(timed.alias("_t"), F.col("end_time"), F.col("rating"))
    first_order = F.struct((~timed).alias("_t"), F.col("end_time"), F.col("rating"))
    return a.groupBy("name").agg(
        F.count(F.lit(1)).alias("rated_games"),
        F.min_by("rating", first_order).alias("first_rating"),
        F.max_by("rating", order).alias("last_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def player_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of every account over the reached games of the crawl.

    Each decoded game counts once, however many paths reach its group. Games
    without an end time come after timed ones for the first rating and before
    them for the last.
    """
    return rating_summary(load_crawl(spark, tables_dir).games)


def standings(crawl: Crawl) -> DataFrame:
    """Games, wins, points and rank of each player in each tournament.

    Games are summed per group and player before groups meet the tournaments
    that link to them. Ranks come from the number of players at each score, so
    no tournament's players are gathered in one place.
    """
    sides = F.array(*(F.struct(F.lower(f"{s}.username").alias("player"), F.col(f"{s}.result").alias("result")) for s in ("white", "black")))
    per_group = crawl.games.select("group_url", F.inline(sides)).groupBy("group_url", "player").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == "win").alias("wins"), F.sum(game_points(F.col("result"))).alias("points")
    )
    rounds = crawl.round_links.select("tournament_url", "round_url").distinct()
    groups = rounds.join(crawl.group_links.select("round_url", "group_url").distinct(), "round_url").select("tournament_url", "group_url").distinct()
    sums = [F.sum(c).alias(c) for c in ("games", "wins", "points")]
    table = groups.join(per_group, "group_url").groupBy("tournament_url", "player").agg(*sums)
    above = Window.partitionBy("tournament_url").orderBy(F.desc("points")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = table.groupBy("tournament_url", "points").agg(F.count(F.lit(1)).alias("n"))
    ranks = ranks.select("tournament_url", "points", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return table.join(ranks, ["tournament_url", "points"]).select("tournament_url", "player", "games", "wins", "points", "rank")


def tournament_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final table of every tournament that the crawl reaches."""
    return standings(load_crawl(spark, tables_dir))


def write_rated_games(responses: DataFrame, path: str) -> DataFrame:
    """The games of all stored group documents in which both players have a
    rating, written as a Parquet table and read back."""
    games = group_games(group_documents(latest_responses(responses)))
    games = games.where(F.col("white_rating").isNotNull() & F.col("black_rating").isNotNull())
    games.write.parquet(path)
    return responses.sparkSession.read.schema(games.schema).parquet(path)


def success_by_rating_gap(games: DataFrame, step: int = 200) -> DataFrame:
    """White's mean score per opening and rating difference, in steps of ``step``.

    A difference beyond 64 bits has a null gap.
    """
    lead = F.try_subtract("white_rating", "black_rating")
    gap = F.try_subtract(lead, F.pmod(lead, F.lit(step).cast("bigint")))
    rows = games.select(opening_name(url_tail("eco")).alias("eco"), gap.alias("gap"), game_points(F.col("white.result")).alias("score"))
    return rows.groupBy("eco", "gap").agg(F.count(F.lit(1)).alias("games"), F.avg("score").alias("score"))


def opening_success_by_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How White scores in each opening against stronger and weaker players."""
    responses = TableSource(spark, tables_dir).responses()
    return success_by_rating_gap(write_rated_games(responses, work_dir(spark, "rated-games")))


# --- Reference SQL ---------------------------------------------------------------------
#
# DuckDB statements of what the crawl jobs return, over views ``responses`` and
# ``titles``. Bodies are parsed with try(json(...)), so text that is not JSON
# becomes null; types are read with json_type (VARCHAR, BIGINT/UBIGINT for
# integers, BOOLEAN, OBJECT, ARRAY, NULL).


def _sql_items(source: str, key_cols: str) -> str:
    """Rows (key_cols, i, e) for each element of the ``lst`` array of ``source``."""
    return f"""SELECT {key_cols}, i, json_extract(lst, CAST(i AS BIGINT)) AS e FROM (
        SELECT {key_cols}, lst, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS i
        FROM {source} WHERE ok)"""


def _sql_string_list(name: str, parent: str, field: str) -> str:
    return f"""{name}_docs AS (
    SELECT w.url, d.status,
           CASE WHEN d.status = 200 AND json_type(d.j, '$.{field}') = 'ARRAY' THEN json_extract(d.j, '$.{field}') END AS lst
    FROM (SELECT DISTINCT url FROM {parent}) w LEFT JOIN docs d ON d.url = w.url),
{name}_ok AS (
    SELECT url, status, lst, coalesce(lst IS NOT NULL AND len(list_filter(json_extract(lst, '$[*]'),
           lambda x: json_type(x) <> 'VARCHAR')) = 0, false) AS ok FROM {name}_docs)"""


_GAME_OK_SQL = """(coalesce(json_type(g, '$.white.username') = 'VARCHAR' AND json_type(g, '$.white.result') = 'VARCHAR'
      AND json_type(g, '$.black.username') = 'VARCHAR' AND json_type(g, '$.black.result') = 'VARCHAR'
      AND json_type(g, '$.pgn') = 'VARCHAR', false)
      AND coalesce(json_type(g, '$.eco') IN ('VARCHAR', 'NULL'), true))"""

_GAME_COLS_SQL = """{'username': json_extract_string(g, '$.white.username'), 'result': json_extract_string(g, '$.white.result')} AS white,
       {'username': json_extract_string(g, '$.black.username'), 'result': json_extract_string(g, '$.black.result')} AS black,
       json_extract_string(g, '$.eco') AS eco, json_extract_string(g, '$.pgn') AS pgn"""

_RATING_COLS_SQL = """CASE WHEN json_type(g, '$.white.rating') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(g, '$.white.rating') AS BIGINT) END AS white_rating,
           CASE WHEN json_type(g, '$.black.rating') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(g, '$.black.rating') AS BIGINT) END AS black_rating"""

_PROFILE_OK_SQL = """status = 200 AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.player_id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.username') = 'VARCHAR'
      AND json_type(j, '$.status') = 'VARCHAR' AND json_type(j, '$.country') = 'VARCHAR'
      AND json_type(j, '$.followers') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.is_streamer') = 'BOOLEAN'
      AND json_type(j, '$.joined') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(j, '$.title') IN ('VARCHAR', 'NULL'), true)"""

_PROFILE_COLS_SQL = """url, CAST(json_extract(j, '$.player_id') AS BIGINT) AS player_id,
       json_extract_string(j, '$.username') AS username, json_extract_string(j, '$.title') AS title,
       json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.country') AS country,
       CAST(json_extract(j, '$.followers') AS BIGINT) AS followers,
       CAST(json_extract(j, '$.is_streamer') AS BOOLEAN) AS is_streamer,
       to_timestamp(CAST(json_extract(j, '$.joined') AS BIGINT)) AS joined"""

DOCS_CTES = f"""latest AS (
    SELECT url, arg_max(status, fetched_at) AS status, arg_max(body, fetched_at) AS body FROM responses GROUP BY url),
docs AS (SELECT url, status, try(json(body)) AS j FROM latest),
profiles AS (
    SELECT regexp_extract(url, '^(.*)/player/([^/]+)$', 1) AS host, {_PROFILE_COLS_SQL}
    FROM docs WHERE regexp_matches(url, '^(.*)/player/([^/]+)$') AND {_PROFILE_OK_SQL})"""

CRAWL_CTES = f"""{DOCS_CTES},
listing_docs AS (
    SELECT d.url, regexp_extract(d.url, '^(.*)/titled/([^/]+)$', 1) AS host, t.title, t.seq, d.status,
           CASE WHEN d.status = 200 AND json_type(d.j) = 'OBJECT'
                THEN json_extract(d.j, '$."' || list_min(json_keys(d.j)) || '"') END AS raw
    FROM docs d JOIN titles t ON regexp_extract(d.url, '^(.*)/titled/([^/]+)$', 2) = t.title
    WHERE regexp_matches(d.url, '^(.*)/titled/([^/]+)$')),
listing_ok AS (
    SELECT *, CASE WHEN json_type(raw) = 'ARRAY' THEN raw END AS lst, coalesce(json_type(raw) = 'ARRAY', false) AS ok
    FROM listing_docs),
listing AS (
    SELECT host, title, seq, json_extract_string(e, '$') AS username, CAST(i AS INTEGER) AS idx
    FROM ({_sql_items('listing_ok', 'host, title, seq')}) WHERE json_type(e) = 'VARCHAR'),
tlist_docs AS (
    SELECT url, status,
           CASE WHEN status = 200 AND json_type(j) = 'OBJECT' THEN json_extract(j, '$."' || list_min(json_keys(j)) || '"') END AS raw
    FROM docs WHERE suffix(url, '/tournaments')),
tlist_ok AS (
    SELECT *, CASE WHEN json_type(raw) = 'ARRAY' THEN raw END AS lst, coalesce(json_type(raw) = 'ARRAY', false) AS ok
    FROM tlist_docs),
tlist_items AS ({_sql_items('tlist_ok', 'url')}),
t_links AS (
    SELECT l.host, l.title, l.seq, l.username, l.idx AS player_idx, CAST(ti.i AS INTEGER) AS idx,
           json_extract_string(ti.e, '$."@id"') AS tournament_url
    FROM listing l JOIN tlist_items ti ON ti.url = l.host || '/player/' || l.username || '/tournaments'
    WHERE json_type(ti.e, '$."@id"') = 'VARCHAR'),
tour_src AS (SELECT tournament_url AS url FROM t_links),
{_sql_string_list('tour', 'tour_src', 'rounds')},
r_links AS (
    SELECT url AS tournament_url, CAST(i AS INTEGER) AS idx, json_extract_string(e, '$') AS round_url
    FROM ({_sql_items('tour_ok', 'url')})),
round_src AS (SELECT round_url AS url FROM r_links),
{_sql_string_list('round', 'round_src', 'groups')},
g_links AS (
    SELECT url AS round_url, CAST(i AS INTEGER) AS idx, json_extract_string(e, '$') AS group_url
    FROM ({_sql_items('round_ok', 'url')})),
grp_docs AS (
    SELECT w.url, d.status,
           CASE WHEN d.status = 200 AND json_type(d.j, '$.games') = 'ARRAY' THEN json_extract(d.j, '$.games') END AS lst
    FROM (SELECT DISTINCT group_url AS url FROM g_links) w LEFT JOIN docs d ON d.url = w.url),
grp_ok AS (
    SELECT url, status, lst, coalesce(lst IS NOT NULL AND len(list_filter(json_extract(lst, '$[*]'),
           lambda g: NOT {_GAME_OK_SQL})) = 0, false) AS ok FROM grp_docs),
games AS (
    SELECT url AS group_url, CAST(i AS INTEGER) AS idx, {_GAME_COLS_SQL}, {_RATING_COLS_SQL},
           CASE WHEN json_type(g, '$.end_time') IN ('BIGINT', 'UBIGINT')
                THEN to_timestamp(CAST(json_extract(g, '$.end_time') AS BIGINT)) END AS end_time
    FROM (SELECT url, i, e AS g FROM ({_sql_items('grp_ok', 'url')}))),
group_paths AS (
    SELECT t.host, t.title, g.group_url, [CAST(t.seq - 1 AS INTEGER), t.player_idx, t.idx, r.idx, g.idx] AS prefix
    FROM t_links t JOIN r_links r ON r.tournament_url = t.tournament_url JOIN g_links g ON g.round_url = r.round_url),
game_paths AS (
    SELECT p.host, p.title, p.group_url, gm.idx, list_append(p.prefix, gm.idx) AS pos, gm.white, gm.black, gm.eco, gm.pgn
    FROM group_paths p JOIN games gm ON gm.group_url = p.group_url),
kept AS (
    SELECT * FROM game_paths gp
    WHERE EXISTS (SELECT 1 FROM profiles p WHERE p.url = gp.host || '/player/' || lower(gp.white.username))
      AND EXISTS (SELECT 1 FROM profiles p WHERE p.url = gp.host || '/player/' || lower(gp.black.username))),
first_paths AS (
    SELECT host, group_url, idx, min(pos) AS pos, any_value(white) AS white, any_value(black) AS black,
           any_value(eco) AS eco, any_value(pgn) AS pgn
    FROM game_paths GROUP BY host, group_url, idx)"""

TITLED_PLAYER_LISTING_SQL = f"WITH {CRAWL_CTES}\nSELECT host, title, seq, username, idx FROM listing"
PLAYER_TOURNAMENT_LINKS_SQL = f"WITH {CRAWL_CTES}\nSELECT host, title, username, player_idx, idx, tournament_url FROM t_links"
TOURNAMENT_ROUND_LINKS_SQL = f"WITH {CRAWL_CTES}\nSELECT tournament_url, idx, round_url FROM r_links"
ROUND_GROUP_LINKS_SQL = f"WITH {CRAWL_CTES}\nSELECT round_url, idx, group_url FROM g_links"
GROUP_GAMES_DECODE_SQL = f"WITH {CRAWL_CTES}\nSELECT group_url, idx, white, black, eco, pgn FROM games"
PROFILE_DECODE_SQL = f"""WITH {DOCS_CTES}
SELECT url, player_id, username, title, status, country, followers, is_streamer, joined FROM profiles"""
CRAWL_GAME_PATHS_SQL = f"WITH {CRAWL_CTES}\nSELECT host, pos, white, black, eco, pgn FROM game_paths"
CRAWL_GAME_PATHS_DEDUP_SQL = f"WITH {CRAWL_CTES}\nSELECT host, group_url, pos, white, black, eco, pgn FROM first_paths"
GAMES_WITH_KNOWN_PLAYERS_SQL = f"WITH {CRAWL_CTES}\nSELECT host, pos, white, black, eco, pgn FROM kept"
GAMES_UNTIL_MISSING_PROFILE_SQL = f"""WITH {CRAWL_CTES},
stops AS (
    SELECT host, min(pos) AS stop_pos FROM game_paths gp
    WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.host = gp.host AND k.pos = gp.pos) GROUP BY host)
SELECT gp.host, gp.pos, gp.white, gp.black, gp.eco, gp.pgn
FROM game_paths gp LEFT JOIN stops s ON s.host = gp.host
WHERE s.stop_pos IS NULL OR gp.pos < s.stop_pos"""
CRAWL_FANOUT_COUNTS_SQL = f"""WITH {CRAWL_CTES}
SELECT group_url, idx, count(*) AS paths, count(DISTINCT title) AS titles, min(pos) AS first_pos
FROM game_paths GROUP BY group_url, idx"""
FIRST_GAMES_IN_CRAWL_ORDER_SQL = f"""WITH {CRAWL_CTES}
SELECT host, pos, white, black, eco, pgn FROM kept ORDER BY pos, host LIMIT 100"""
CRAWL_DATASET_EXPORT_SQL = f"""WITH {CRAWL_CTES}
SELECT host, white, black, eco, pgn, pos FROM kept ORDER BY pos, host LIMIT 100"""
CRAWL_DATASET_EXPORT_DEDUP_SQL = f"""WITH {CRAWL_CTES}
SELECT host, group_url, pos, white, black, eco, pgn FROM first_paths fp
WHERE EXISTS (SELECT 1 FROM profiles p WHERE p.url = fp.host || '/player/' || lower(fp.white.username))
  AND EXISTS (SELECT 1 FROM profiles p WHERE p.url = fp.host || '/player/' || lower(fp.black.username))
ORDER BY pos, host LIMIT 100"""
TITLED_PLAYERS_WITHOUT_PROFILE_SQL = f"""WITH {CRAWL_CTES}
SELECT DISTINCT l.host, l.title, l.username,
       CASE WHEN d.url IS NULL THEN 'missing' WHEN d.status <> 200 THEN 'http_error' ELSE 'invalid_body' END AS reason
FROM listing l LEFT JOIN docs d ON d.url = l.host || '/player/' || lower(l.username)
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.url = l.host || '/player/' || lower(l.username))"""
FIRST_SEEN_PROFILES_SQL = f"""WITH {CRAWL_CTES},
sides AS (
    SELECT host, lower(white.username) AS name, pos, 0 AS side_rank FROM kept
    UNION ALL SELECT host, lower(black.username), pos, 1 FROM kept),
firsts AS (
    SELECT host, name, arg_min(pos, [pos, [side_rank]]) AS first_pos, arg_min(side_rank, [pos, [side_rank]]) AS side_rank
    FROM sides GROUP BY host, name)
SELECT f.host, f.name, f.first_pos, CASE WHEN f.side_rank = 0 THEN 'white' ELSE 'black' END AS side,
       p.player_id, p.username, p.title, p.status, p.country, p.followers, p.is_streamer, p.joined
FROM firsts f JOIN profiles p ON p.url = f.host || '/player/' || f.name"""

_ALL_GROUPS_CTES = f"""{DOCS_CTES},
grp_docs AS (
    SELECT url, status,
           CASE WHEN status = 200 AND json_type(j, '$.games') = 'ARRAY' THEN json_extract(j, '$.games') END AS lst
    FROM docs),
grp_ok AS (
    SELECT url, status, lst, coalesce(lst IS NOT NULL AND len(list_filter(json_extract(lst, '$[*]'),
           lambda g: NOT {_GAME_OK_SQL})) = 0, false) AS ok FROM grp_docs)"""
STREAMING_GROUP_DECODE_SQL = f"""WITH {_ALL_GROUPS_CTES}
SELECT url AS group_url, CAST(i AS INTEGER) AS idx, {_GAME_COLS_SQL}
FROM (SELECT url, i, e AS g FROM ({_sql_items('grp_ok', 'url')}))"""
STREAMING_PROFILE_INGEST_SQL = PROFILE_DECODE_SQL

WANTED_CTES = f"""{CRAWL_CTES},
hosts AS (
    SELECT DISTINCT regexp_extract(d.url, '^(.*)/titled/([^/]+)$', 1) AS host
    FROM latest d JOIN titles t ON regexp_extract(d.url, '^(.*)/titled/([^/]+)$', 2) = t.title
    WHERE regexp_matches(d.url, '^(.*)/titled/([^/]+)$')),
listing_urls AS (SELECT h.host || '/titled/' || t.title AS url FROM hosts h, titles t),
wanted_all AS (
    SELECT u.url, 'titled' AS stage, 1 AS stage_order, coalesce(lo.ok, false) AS ok
    FROM listing_urls u LEFT JOIN listing_ok lo ON lo.url = u.url
    UNION ALL
    SELECT u.url, 'tournaments', 2, coalesce(tl.ok, false)
    FROM (SELECT DISTINCT host || '/player/' || username || '/tournaments' AS url FROM listing) u
    LEFT JOIN tlist_ok tl ON tl.url = u.url
    UNION ALL SELECT url, 'tournament', 3, ok FROM tour_ok
    UNION ALL SELECT url, 'round', 4, ok FROM round_ok
    UNION ALL SELECT url, 'group', 5, ok FROM grp_ok
    UNION ALL
    SELECT u.url, 'profile', 6, EXISTS (SELECT 1 FROM profiles p WHERE p.url = u.url)
    FROM (SELECT DISTINCT gp.host || '/player/' || lower(n.name) AS url
          FROM (SELECT DISTINCT host, group_url FROM group_paths) gp
          JOIN (SELECT group_url, white.username AS name FROM games
                UNION ALL SELECT group_url, black.username FROM games) n ON n.group_url = gp.group_url) u),
wanted AS (
    SELECT url, arg_min(stage, stage_order) AS stage, arg_min(ok, stage_order) AS ok FROM wanted_all GROUP BY url),
assessed AS (
    SELECT w.url, w.stage, l.status AS last_status,
           (SELECT count(*) FROM responses r WHERE r.url = w.url) AS attempts,
           CASE WHEN l.url IS NULL THEN 'missing' WHEN l.status <> 200 THEN 'http_error'
                WHEN NOT w.ok THEN 'invalid_body' END AS reason
    FROM wanted w LEFT JOIN latest l ON l.url = w.url)"""

REJECTED_RESPONSES_SQL = f"""WITH {WANTED_CTES}
SELECT url, stage, reason FROM assessed WHERE reason IS NOT NULL"""
CRAWL_RETRY_FRONTIER_SQL = f"""WITH {WANTED_CTES}
SELECT url, stage, last_status, attempts FROM assessed
WHERE last_status IS NULL OR last_status IN ({", ".join(str(s) for s in RETRYABLE_STATUSES)})"""

RESUME_CRAWL_EXPORT_SQL = f"""WITH {CRAWL_CTES},
top AS (SELECT * FROM kept ORDER BY pos, host LIMIT 100),
sides AS (
    SELECT host, lower(white.username) AS name, pos, 0 AS side_rank FROM top
    UNION ALL SELECT host, lower(black.username), pos, 1 FROM top),
firsts AS (
    SELECT name, arg_min(host, {{'p': pos, 'h': host, 's': side_rank}}) AS host,
           arg_min(pos, {{'p': pos, 'h': host, 's': side_rank}}) AS first_pos
    FROM sides GROUP BY name)
SELECT p.player_id, p.username, p.title, p.status, p.country, p.followers, p.is_streamer, p.joined, f.first_pos
FROM firsts f JOIN profiles p ON p.url = f.host || '/player/' || f.name
WHERE f.name NOT IN (SELECT lower(username) FROM players WHERE username IS NOT NULL)"""

PLAYER_RATING_SUMMARY_SQL = f"""WITH {CRAWL_CTES},
sides AS (
    SELECT lower(white.username) AS name, white_rating AS rating, end_time FROM games
    UNION ALL SELECT lower(black.username), black_rating, end_time FROM games)
SELECT name, count(*) AS rated_games,
       arg_min(rating, {{'u': end_time IS NULL, 't': end_time, 'r': rating}}) AS first_rating,
       arg_max(rating, {{'k': end_time IS NOT NULL, 't': end_time, 'r': rating}}) AS last_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM sides WHERE rating IS NOT NULL GROUP BY name"""

_DRAWS_SQL = ", ".join(f"'{w}'" for w in DRAW_WORDS)
TOURNAMENT_STANDINGS_SQL = f"""WITH {CRAWL_CTES},
tournament_groups AS (
    SELECT DISTINCT r.tournament_url, g.group_url FROM r_links r JOIN g_links g ON g.round_url = r.round_url),
sides AS (
    SELECT group_url, lower(white.username) AS player, white.result AS result FROM games
    UNION ALL SELECT group_url, lower(black.username), black.result FROM games),
totals AS (
    SELECT tournament_url, player, count(*) AS games, count(*) FILTER (WHERE result = 'win') AS wins,
           CAST(sum(CASE WHEN result = 'win' THEN 1 WHEN result IN ({_DRAWS_SQL}) THEN 0.5 ELSE 0 END) AS DOUBLE) AS points
    FROM tournament_groups JOIN sides USING (group_url) GROUP BY tournament_url, player)
SELECT *, rank() OVER (PARTITION BY tournament_url ORDER BY points DESC) AS rank FROM totals"""

OPENING_SUCCESS_BY_RATING_GAP_SQL = f"""WITH {_ALL_GROUPS_CTES},
games AS (
    SELECT {_GAME_COLS_SQL}, {_RATING_COLS_SQL} FROM (SELECT url, i, e AS g FROM ({_sql_items('grp_ok', 'url')})))
SELECT regexp_extract(regexp_extract(eco, '[^/]*$'), '^([^0-9]*)', 1) AS eco,
       CAST(200 * floor((white_rating - black_rating) / 200) AS BIGINT) AS gap, count(*) AS games,
       avg(CASE WHEN white.result = 'win' THEN 1 WHEN white.result IN ({_DRAWS_SQL}) THEN 0.5 ELSE 0 END) AS score
FROM games WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY 1, 2"""
