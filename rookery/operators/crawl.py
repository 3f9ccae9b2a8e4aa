"""The crawl over stored API documents, as set-based Spark jobs.

A crawl walks title listings -> players' tournament lists -> tournaments ->
rounds -> groups -> games, and fetches each game player's profile. Here every
stored fetch is a row of ``responses(url, status, body, fetched_at)``: a request
becomes an equi-join on ``url``, decoding becomes a VARIANT parse with typed
checks, and following a list becomes ``posexplode``. Only the latest fetch of a
URL counts. Each document is decoded once per URL, however many paths reach it.

Positions: every path carries ``pos``, the zero-based indexes of the title (by
``seq``), the listing entry, the tournament, the round, the group and the game.
Sorting by ``pos`` (arrays compare element by element) gives crawl order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.json import is_json_type, json_array, json_doc, json_smallest_key_list
from rookery.operators.skew import balanced_join
from rookery.sources.workspace import checkpoint_root

TITLED_URL = r"^(.*)/titled/([^/]+)$"
PROFILE_URL = r"^(.*)/player/([^/]+)$"

# Statuses worth fetching again: rate limiting and server-side failures.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Crawl stages in walk order.
STAGES = ("titled", "tournaments", "tournament", "round", "group", "profile")

GAME_FIELDS = ("white", "black", "eco", "pgn")


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per url: the fetch with the greatest ``fetched_at`` and the fetch count.

    A single grouped ``max_by``: each partial aggregate keeps one candidate per
    url, so a url fetched many times is combined map-side before the shuffle.
    Late-arriving rows count by their ``fetched_at``, not their storage order.
    """
    latest = F.max_by(F.struct("status", "body", "fetched_at"), "fetched_at")
    return (
        responses.groupBy("url")
        .agg(latest.alias("r"), F.count(F.lit(1)).alias("fetches"))
        .select("url", "r.status", "r.body", "r.fetched_at", "fetches")
    )


def parsed_documents(latest: DataFrame) -> DataFrame:
    """The latest fetches with their bodies parsed once: url, status, fetches, doc.

    Every document function below accepts either this table or the raw
    latest fetches (with ``body``), and parses only in the second case.
    """
    return latest.select("url", "status", "fetches", json_doc("body").alias("doc"))


def _doc(df: DataFrame) -> Column:
    return F.col("doc") if "doc" in df.columns else json_doc("body")


def _doc_source(df: DataFrame) -> DataFrame:
    """url, status and the parsed document of every latest fetch."""
    return df.select("url", "status", _doc(df).alias("doc"))


def epoch_time(seconds: Column) -> Column:
    """The time of epoch seconds, or null outside the years 1 to 9999."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def _reason(status: Column, ok: Column) -> Column:
    """Why a wanted document cannot be used, or null when it can."""
    return (
        F.when(status.isNull(), F.lit("missing"))
        .when(status != 200, F.lit("http_error"))
        .when(~F.coalesce(ok, F.lit(False)), F.lit("invalid_body"))
    )


def _string(v: Column, path: str = "$") -> Column:
    return F.variant_get(v, path, "string")


def _is_string(v: Column, path: str = "$") -> Column:
    return is_json_type(F.variant_get(v, path, "variant"), "STRING")


def _is_integer(v: Column, path: str) -> Column:
    return is_json_type(F.variant_get(v, path, "variant"), "TINYINT", "SMALLINT", "INT", "BIGINT")


def _optional(v: Column, path: str, *types: str) -> Column:
    """Absent, JSON null, or of one of the types."""
    value = F.variant_get(v, path, "variant")
    return value.isNull() | F.is_variant_null(value) | is_json_type(value, *types)


def valid_game(g: Column) -> Column:
    """A game object with string username and result on both sides and a string pgn.

    ``eco`` may be absent (or null) but, when present, must be a string.
    """
    return (
        _is_string(g, "$.white.username")
        & _is_string(g, "$.white.result")
        & _is_string(g, "$.black.username")
        & _is_string(g, "$.black.result")
        & _is_string(g, "$.pgn")
        & _optional(g, "$.eco", "STRING")
    )


def game_struct_columns(g: Column) -> list[Column]:
    def side(name: str) -> Column:
        return F.struct(
            _string(g, f"$.{name}.username").alias("username"), _string(g, f"$.{name}.result").alias("result")
        )

    return [
        side("white").alias("white"),
        side("black").alias("black"),
        F.try_variant_get(g, "$.eco", "string").alias("eco"),
        _string(g, "$.pgn").alias("pgn"),
    ]


# --- Documents, decoded once per url --------------------------------------------------


def listing_documents(latest: DataFrame, titles: DataFrame) -> DataFrame:
    """Title listing documents: host, title, seq, status, ok, items.

    A listing is ``{host}/titled/{title}`` for a title of ``titles``; its list
    is the array under the smallest key of the body object.
    """
    docs = _doc_source(latest.where(F.col("url").rlike(TITLED_URL))).select(
        "url",
        F.regexp_extract("url", TITLED_URL, 1).alias("host"),
        F.regexp_extract("url", TITLED_URL, 2).alias("title"),
        "status",
        "doc",
    )
    docs = docs.join(titles.select("title", "seq"), "title")
    items = json_smallest_key_list(F.col("doc"))
    return docs.select("url", "host", "title", "seq", "status", items.alias("items")).withColumn(
        "ok", (F.col("status") == 200) & F.col("items").isNotNull()
    )


def titled_listing(listing_docs: DataFrame) -> DataFrame:
    """Account names of each good listing: host, title, seq, username, idx.

    ``listing_docs`` comes from ``listing_documents``. ``idx`` is the position
    in the list; non-string entries give no row.
    """
    docs = listing_docs.where("ok")
    rows = docs.select("host", "title", "seq", F.posexplode("items").alias("idx", "item"))
    return rows.where(_is_string(F.col("item"))).select(
        "host", "title", "seq", _string(F.col("item")).alias("username"), F.col("idx").cast("int")
    )


def tournament_list_documents(latest: DataFrame, list_key: str | None = None) -> DataFrame:
    """``{host}/player/{name}/tournaments`` documents: url, status, ok, items.

    The list is the one under the smallest key in byte order ('finished'
    before 'in_progress' before 'registered'), or under ``list_key`` if given.
    """
    docs = _doc_source(latest.where(F.col("url").endswith("/tournaments")))
    if list_key is None:
        items = json_smallest_key_list(F.col("doc"))
    else:
        items = json_array(F.col("doc"), f"$['{list_key}']")
    return docs.select("url", "status", items.alias("items")).withColumn(
        "ok", (F.col("status") == 200) & F.col("items").isNotNull()
    )


def tournaments_url(host: Column, username: Column) -> Column:
    return F.concat(host, F.lit("/player/"), username, F.lit("/tournaments"))


def profile_url(host: Column, name: Column) -> Column:
    return F.concat(host, F.lit("/player/"), name)


def player_tournaments(listing: DataFrame, tournament_lists: DataFrame) -> DataFrame:
    """Tournament URLs listed for each listing row, in list order.

    Columns: host, title, seq, username, player_idx, idx, tournament_url. Each
    tournaments document (from ``tournament_list_documents``) is decoded once
    and then joined to every listing row that names it (a name listed under two
    titles gives rows for both).
    """
    docs = tournament_lists.where("ok")
    links = docs.select("url", F.posexplode("items").alias("idx", "item"))
    links = links.where(_is_string(F.col("item"), "$['@id']")).select(
        "url", F.col("idx").cast("int"), _string(F.col("item"), "$['@id']").alias("tournament_url")
    )
    rows = listing.select(
        "host", "title", "seq", "username", F.col("idx").alias("player_idx"),
        tournaments_url(F.col("host"), F.col("username")).alias("url"),
    )
    return rows.join(links, "url").drop("url")


def string_list_documents(latest: DataFrame, urls: DataFrame, field: str) -> DataFrame:
    """Documents at ``urls`` holding a list of URL strings under ``field``.

    Columns: url, status, ok, items. A document is good only when every entry
    is a string, as a typed decode of the whole document would require.
    """
    wanted = urls.select("url").distinct()
    docs = wanted.join(_doc_source(latest), "url", "left")
    items = json_array(F.col("doc"), f"$.{field}")
    docs = docs.select("url", "status", items.alias("items"))
    all_strings = F.forall("items", lambda v: is_json_type(v, "STRING"))
    return docs.withColumn("ok", (F.col("status") == 200) & F.col("items").isNotNull() & all_strings)


def expand_links(docs: DataFrame, parent: str, child: str) -> DataFrame:
    """Rows ``parent, idx, child`` for each entry of the good documents."""
    rows = docs.where("ok").select(F.col("url").alias(parent), F.posexplode("items").alias("idx", "item"))
    return rows.select(parent, F.col("idx").cast("int"), _string(F.col("item")).alias(child))


def group_documents(latest: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Group documents at ``urls``, or all there are: url, status, ok, items (the games).

    A group is good only when every game is valid; one bad game rejects it.
    """
    docs = _doc_source(latest)
    if urls is not None:
        docs = urls.select("url").distinct().join(docs, "url", "left")
    items = json_array(F.col("doc"), "$.games")
    docs = docs.select("url", "status", items.alias("items"))
    return docs.withColumn(
        "ok", (F.col("status") == 200) & F.col("items").isNotNull() & F.forall("items", valid_game)
    )


def group_games(docs: DataFrame) -> DataFrame:
    """Typed games of the good groups: group_url, idx, white, black, eco, pgn,
    and the optional white_rating, black_rating and end_time (null when absent
    or not an integer)."""
    rows = docs.where("ok").select(F.col("url").alias("group_url"), F.posexplode("items").alias("idx", "g"))
    g = F.col("g")
    optional = [
        F.when(_is_integer(g, "$.white.rating"), F.variant_get(g, "$.white.rating", "bigint")).alias("white_rating"),
        F.when(_is_integer(g, "$.black.rating"), F.variant_get(g, "$.black.rating", "bigint")).alias("black_rating"),
        F.when(_is_integer(g, "$.end_time"), epoch_time(F.variant_get(g, "$.end_time", "bigint"))).alias("end_time"),
    ]
    return rows.select("group_url", F.col("idx").cast("int"), *game_struct_columns(g), *optional)


PROFILE_COLUMNS = ("player_id", "username", "title", "status", "country", "followers", "is_streamer", "joined")


def profile_documents(latest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``{host}/player/{name}`` documents: url, host, status, ok and decoded fields.

    Required: integer player_id, followers and joined (epoch seconds), string
    username, status and country, boolean is_streamer; title is an optional
    string. Extra fields are ignored. A ``joined`` that is no date in the years 1
    to 9999 makes a document invalid. ``carry`` names columns of the fetches to
    keep.
    """
    docs = latest.where(F.col("url").rlike(PROFILE_URL))
    docs = docs.select("url", F.regexp_extract("url", PROFILE_URL, 1).alias("host"), "status", _doc(docs).alias("v"), *carry)
    v = F.col("v")
    typed = (
        _is_integer(v, "$.player_id")
        & _is_string(v, "$.username")
        & _is_string(v, "$.status")
        & _is_string(v, "$.country")
        & _is_integer(v, "$.followers")
        & is_json_type(F.variant_get(v, "$.is_streamer", "variant"), "BOOLEAN")
        & _is_integer(v, "$.joined")
        & epoch_time(F.try_variant_get(v, "$.joined", "bigint")).isNotNull()
        & _optional(v, "$.title", "STRING")
    )
    return docs.select(
        "url",
        "host",
        "status",
        ((F.col("status") == 200) & F.coalesce(typed, F.lit(False))).alias("ok"),
        F.try_variant_get(v, "$.player_id", "bigint").alias("player_id"),
        F.try_variant_get(v, "$.username", "string").alias("username"),
        F.try_variant_get(v, "$.title", "string").alias("title"),
        F.try_variant_get(v, "$.status", "string").alias("status_text"),
        F.try_variant_get(v, "$.country", "string").alias("country"),
        F.try_variant_get(v, "$.followers", "bigint").alias("followers"),
        F.try_variant_get(v, "$.is_streamer", "boolean").alias("is_streamer"),
        epoch_time(F.try_variant_get(v, "$.joined", "bigint")).alias("joined"),
        *carry,
    )


def decoded_profiles(profile_docs: DataFrame) -> DataFrame:
    """Valid profile documents (from ``profile_documents``): url, host and fields."""
    docs = profile_docs.where("ok")
    return docs.select("url", "host", "player_id", "username", "title",
                       F.col("status_text").alias("status"), "country", "followers", "is_streamer", "joined")


# --- Walking the documents ---------------------------------------------------------------


@dataclass
class Crawl:
    """Every level of a crawl over stored responses, as lazily planned DataFrames."""

    fetches: DataFrame
    listing_docs: DataFrame
    listing: DataFrame
    tournament_lists: DataFrame
    tournament_links: DataFrame
    tournament_docs: DataFrame
    round_links: DataFrame
    round_docs: DataFrame
    group_links: DataFrame
    group_docs: DataFrame
    games: DataFrame
    profile_docs: DataFrame
    profiles: DataFrame

    def group_paths(self) -> DataFrame:
        """Every path down to a group: host, title, group_url, prefix (five indexes)."""
        t = self.tournament_links.select(
            "host", "title", "seq", "player_idx", F.col("idx").alias("t_idx"), "tournament_url"
        )
        r = self.round_links.select("tournament_url", F.col("idx").alias("r_idx"), "round_url")
        g = self.group_links.select("round_url", F.col("idx").alias("g_idx"), "group_url")
        paths = t.join(r, "tournament_url").join(g, "round_url")
        prefix = F.array((F.col("seq") - 1).cast("int"), "player_idx", "t_idx", "r_idx", "g_idx")
        return paths.select("host", "title", "group_url", prefix.alias("prefix"))

    def game_paths(self) -> DataFrame:
        """Every (path, game): host, title, group_url, idx, pos, white, black, eco, pgn."""
        paths = self.group_paths()
        rows = paths.join(self.games, "group_url")
        pos = F.concat("prefix", F.array("idx"))
        return rows.select("host", "title", "group_url", "idx", pos.alias("pos"), *GAME_FIELDS)

    def first_group_paths(self) -> DataFrame:
        """Per (host, group_url), the smallest path prefix reaching it."""
        return self.group_paths().groupBy("host", "group_url").agg(F.min("prefix").alias("prefix"))

    def first_game_paths(self) -> DataFrame:
        """Each reached game once per host, at its first path.

        The minimum is taken per group before games are attached, so the
        fan-out of repeated paths is never materialised.
        """
        rows = self.first_group_paths().join(self.games, "group_url")
        pos = F.concat("prefix", F.array("idx"))
        return rows.select("host", "group_url", "idx", pos.alias("pos"), *GAME_FIELDS)

    def known_games(self) -> DataFrame:
        """(host, group_url, idx) of reached games whose two lower-cased players
        have a valid profile document on that host.

        Checked once per game and host, not once per path. Player names are
        reduced to distinct (host, name) pairs before they meet the profiles,
        so an account named in many games costs one lookup; the games of the
        few names without a profile are then removed with an anti join.
        """
        reached = self.group_paths().select("host", "group_url").distinct().join(
            self.games.select("group_url", "idx", "white", "black"), "group_url"
        )
        ends = reached.select(
            "host", "group_url", "idx",
            F.explode(F.array(F.lower("white.username"), F.lower("black.username"))).alias("name"),
        )
        names = ends.select("host", "name").distinct()
        have = self.profiles.select(F.col("url").alias("p_url")).distinct()
        unknown = names.join(have, profile_url(F.col("host"), F.col("name")) == F.col("p_url"), "left_anti")
        unknown = unknown.select(profile_url(F.col("host"), F.col("name")).alias("u_url"))
        ends = ends.withColumn("e_url", profile_url(F.col("host"), F.col("name")))
        failing = balanced_join(ends, unknown, "e_url", "u_url", "left_semi").select("host", "group_url", "idx")
        return reached.select("host", "group_url", "idx").join(failing, ["host", "group_url", "idx"], "left_anti")

    def kept_game_paths(self) -> DataFrame:
        """Game paths whose two players have profiles; other paths drop whole."""
        return self.game_paths().join(self.known_games(), ["host", "group_url", "idx"], "left_semi")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder, computing the rows once (cached meanwhile)."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def walk(responses: DataFrame, titles: DataFrame, materialize: bool = False, list_key: str | None = None) -> Crawl:
    """Plan every level of the crawl over the latest fetch of each url.

    With ``materialize`` every latest document is parsed once into a VARIANT
    and checkpointed to the shared checkpoint folder, and so are the group
    links, group documents and profile documents, so jobs that read the crawl
    several times parse every stored body once.
    """
    latest = latest_responses(responses)
    if materialize:
        latest = _checkpointed(parsed_documents(latest))
    fetches = latest.select("url", "status", "fetches")
    listing_docs = listing_documents(latest, titles)
    listing = titled_listing(listing_docs)
    t_lists = tournament_list_documents(latest, list_key)
    t_links = player_tournaments(listing, t_lists)
    t_docs = string_list_documents(latest, t_links.select(F.col("tournament_url").alias("url")), "rounds")
    r_links = expand_links(t_docs, "tournament_url", "round_url")
    r_docs = string_list_documents(latest, r_links.select(F.col("round_url").alias("url")), "groups")
    g_links = expand_links(r_docs, "round_url", "group_url")
    g_docs = group_documents(latest, g_links.select(F.col("group_url").alias("url")))
    p_docs = profile_documents(latest)
    if materialize:
        # the level tables are small; the decoded games and profiles are what
        # every later step reads again
        g_links = _checkpointed(g_links)
        g_docs = _checkpointed(group_documents(latest, g_links.select(F.col("group_url").alias("url"))))
        p_docs = _checkpointed(p_docs)
    games = group_games(g_docs)
    profiles = decoded_profiles(p_docs)
    return Crawl(
        fetches, listing_docs, listing, t_lists, t_links, t_docs, r_links, r_docs, g_links, g_docs, games, p_docs, profiles
    )


def first_seen(kept: DataFrame, profiles: DataFrame, known_names: DataFrame | None = None, per_host: bool = True) -> DataFrame:
    """Each player's profile once, at the first kept game naming them.

    ``kept`` has host, pos, white, black. Games are ordered by (pos, host) and
    White comes before Black within a game. Names are lower-cased, so two
    spellings of one account are one player. ``known_names`` (column ``name``)
    are skipped. Returns host, name, first_pos, side and the profile fields.
    """
    sides = F.array(
        F.struct(F.lower("white.username").alias("name"), F.lit(0).alias("side_rank")),
        F.struct(F.lower("black.username").alias("name"), F.lit(1).alias("side_rank")),
    )
    a = kept.select("host", "pos", F.inline(sides))
    keys = ["host", "name"] if per_host else ["name"]
    first = a.groupBy(*keys).agg(F.min(F.struct("pos", "host", "side_rank")).alias("f"))
    first = first.select(
        F.col("f.host").alias("host"), "name", F.col("f.pos").alias("first_pos"),
        F.when(F.col("f.side_rank") == 0, "white").otherwise("black").alias("side"),
    )
    if known_names is not None:
        first = first.join(known_names.select("name").distinct(), "name", "left_anti")
    p = profiles.select(F.col("url").alias("p_url"), *[F.col(c) for c in PROFILE_COLUMNS])
    first = first.withColumn("p_url", profile_url(F.col("host"), F.col("name")))
    return first.join(p, "p_url").drop("p_url")


def wanted_documents(crawl: Crawl, titles: DataFrame) -> DataFrame:
    """Every url the crawl wants, with its stage and why it fails (null when usable).

    Wanted: the listings of every title for each host with any titled listing,
    the tournaments document of every listed name, every tournament, round and
    group reached, and the profile of every lower-cased name in a good group's
    games on the host of the path reaching it.
    """
    # the titles a crawl starts from: a fixed list of eight, held as one array
    title_list = titles.select(F.collect_list(F.struct("title", "seq"))).scalar()
    hosts = (
        crawl.fetches.where(F.col("url").rlike(TITLED_URL))
        .select(F.regexp_extract("url", TITLED_URL, 1).alias("host"), F.regexp_extract("url", TITLED_URL, 2).alias("title"))
        .join(titles.select("title"), "title", "left_semi")
        .select("host")
        .distinct()
    )
    listing_urls = hosts.select("host", F.explode(title_list).alias("t")).select(
        F.concat(F.col("host"), F.lit("/titled/"), F.col("t.title")).alias("url")
    )
    listing_docs = crawl.listing_docs.select("url", "ok")
    listing_w = listing_urls.join(listing_docs, "url", "left").select("url", F.lit("titled").alias("stage"), "ok")

    t_urls = crawl.listing.select(tournaments_url(F.col("host"), F.col("username")).alias("url")).distinct()
    t_docs = crawl.tournament_lists.select("url", "ok")
    tourn_w = t_urls.join(t_docs, "url", "left").select("url", F.lit("tournaments").alias("stage"), "ok")

    tour_w = crawl.tournament_docs.select("url", F.lit("tournament").alias("stage"), "ok")
    round_w = crawl.round_docs.select("url", F.lit("round").alias("stage"), "ok")
    group_w = crawl.group_docs.select("url", F.lit("group").alias("stage"), "ok")

    good_groups = crawl.group_paths().select("host", "group_url").distinct()
    names = good_groups.join(crawl.games, "group_url").select(
        "host", F.explode(F.array(F.lower("white.username"), F.lower("black.username"))).alias("name")
    )
    p_urls = names.select(profile_url(F.col("host"), F.col("name")).alias("url")).distinct()
    p_docs = crawl.profile_docs.select("url", "ok")
    prof_w = p_urls.join(p_docs, "url", "left").select("url", F.lit("profile").alias("stage"), "ok")

    wanted = listing_w.unionByName(tourn_w).unionByName(tour_w).unionByName(round_w).unionByName(group_w).unionByName(prof_w)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    wanted = wanted.groupBy("url").agg(F.min_by(F.struct("stage", "ok"), order).alias("w"))
    wanted = wanted.select("url", "w.stage", "w.ok")
    stats = crawl.fetches.select("url", F.col("status").alias("last_status"), F.col("fetches").alias("attempts"))
    out = wanted.join(stats, "url", "left")
    return out.withColumn("reason", _reason(F.col("last_status"), F.col("ok")))
