"""The analyses and the crawl on hand-worked inputs."""

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.functions.columns import pgn_result
from rookery.operators.crawl import first_seen, walk, wanted_documents
from rookery.operators.edges import to_edges, to_vertices
from rookery.operators.graph import Graph, triplets
from rookery.plans import analyses, crawl as crawl_jobs, reports
from rookery.sources.tables import read_matches, read_players
from tests import golden


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    golden.write_jsonl(d / "matches.json", golden.MATCHES)
    golden.write_jsonl(d / "players.json", golden.PLAYERS)
    return str(d)


@pytest.fixture(scope="module")
def graph(spark, golden_dir):
    m = read_matches(spark, f"{golden_dir}/matches.json")
    p = read_players(spark, f"{golden_dir}/players.json")
    return Graph(to_vertices(p), to_edges(m))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_result_from_game_text(spark, golden_dir):
    m = read_matches(spark, f"{golden_dir}/matches.json")
    got = [r[0] for r in m.select(pgn_result("pgn")).collect()]
    assert got == ["1-0", "1-0", "0-1", "1/2-1/2", "", "", "0-1"]


def test_triplets_drop_unknown_player(graph):
    assert triplets(graph).count() == 6


def test_opening_counts(graph):
    got = analyses.opening_counts(graph).collect()
    assert [(r.eco, r["count"]) for r in got] == [
        ("Sicilian-Defense-", 2),
        ("Closed-Sicilian-Defense", 1),
        ("Sicilian-Defense", 1),
        ("Sicilian-Defense-Open...", 1),
    ]


def test_follower_ranking_breaks_ties_by_id(graph):
    got = analyses.follower_ranking_of(graph).collect()
    assert [(r.id, r.max_followers) for r in got] == [("ann", 900), ("cy", 900), ("bob", 50), ("eve", 7), ("dee", 0)]


def test_country_matchups(graph):
    got = rows(analyses.country_matchups_of(graph), "w_player", "w_country", "b_player", "b_country")
    assert got == sorted([("ann", "US", "bob", "ES")] * 2 + [("dee", "US", "cy", "NO")])


def test_cohorts_exclude_the_cutoff_second(graph):
    assert rows(analyses.white_cohorts(graph), "date", "count") == [(2010, 2), (2015, 1)]


def test_cohorts_do_not_depend_on_session_time_zone(spark, graph):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows(analyses.white_cohorts(graph), "date", "count")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(2010, 2), (2015, 1)]


def test_degrees(graph):
    from rookery.operators.graph import in_degrees, out_degrees

    assert rows(in_degrees(graph), "id", "inDegree") == [("ann", 2), ("bob", 3), ("cy", 2)]
    assert rows(out_degrees(graph), "id", "outDegree") == [("ann", 3), ("bob", 1), ("cy", 1), ("dee", 1), ("ghost", 1)]


def test_pagerank(graph):
    got = {r.id: round(r.pagerank, 6) for r in analyses.player_importance(graph).collect()}
    assert got == {"ann": 1.876572, "cy": 1.394801, "bob": 1.272579, "dee": 0.228024, "eve": 0.228024}


def test_pagerank_sums_to_vertex_count(graph):
    total = sum(r.pagerank for r in analyses.player_importance(graph).collect())
    assert total == pytest.approx(5.0)


def test_outcome_shares(graph):
    got = analyses.outcome_shares_of(graph).collect()
    assert got[0].result == "win-resigned" and got[0]["count"] == 3
    assert got[0].percentage == pytest.approx(3 / 7)
    assert sorted(r.result for r in got[1:]) == ["agreed-agreed", "resigned-win", "timeout-win", "win-checkmated"]
    assert sum(r.percentage for r in got) == pytest.approx(1.0)


def test_report_folders_and_chart_series(spark, golden_dir, tmp_path):
    out = str(tmp_path / "reports")
    written = reports.run_reports(spark, f"{golden_dir}/matches.json", f"{golden_dir}/players.json", out)
    assert sorted((r.result, r.content, r.rows) for r in written.collect()) == [
        ("q1", "sicilian_opening_counts", 4),
        ("q2", "follower_ranking", 5),
        ("q3", "country_matchups", 3),
        ("q4", "white_join_cohorts", 2),
        ("q5", "black_game_ranking", 3),
        ("q5", "white_game_ranking", 5),
        ("q6", "player_pagerank", 5),
        ("q7", "outcome_shares", 5),
    ]
    series = reports.chart_series(spark, out).persist()
    assert series.count() == 10
    openings = rows(series.where("series = 'openings'"), "label", "value")
    assert openings == [("Closed-Sicilian-Defense", 1.0), ("Sicilian-Defense", 1.0), ("Sicilian-Defense-Open", 1.0)]
    assert rows(series.where("series = 'cohorts'"), "label", "value") == [("2010", 2.0), ("2015", 1.0)]
    # a rerun writes new folders with the same rows and leaves the old ones alone
    out2 = str(tmp_path / "reports-again")
    again = reports.run_reports(spark, f"{golden_dir}/matches.json", f"{golden_dir}/players.json", out2)
    assert sorted(r.rows for r in again.collect()) == sorted(r.rows for r in written.collect())
    assert reports.chart_series(spark, out2).count() == 10
    assert reports.chart_series(spark, out).count() == 10
    reports.run_reports(spark, f"{golden_dir}/matches.json", f"{golden_dir}/players.json", out)
    first, second = (rows(reports.chart_series(spark, o), "series", "label", "value") for o in (out, out2))
    assert first == second


def test_unreadable_line_is_an_all_null_edge(spark, golden_dir, tmp_path):
    path = tmp_path / "matches.json"
    # a deliberately unreadable line, made up for the test
    text = open(f"{golden_dir}/matches.json").read() + "not json\n"
    path.write_text(text)
    g = Graph(to_vertices(read_players(spark, f"{golden_dir}/players.json")), to_edges(read_matches(spark, str(path))))
    shares = analyses.outcome_shares_of(g).collect()
    assert sum(r["count"] for r in shares) == 8
    assert any(r.w_result is None and r.b_result is None and r.result is None for r in shares)


# --- the crawl ------------------------------------------------------------------


@pytest.fixture(scope="module")
def crawl(spark):
    responses = spark.createDataFrame(golden.crawl_responses(), schemas.RESPONSES)
    titles = spark.createDataFrame(golden.TITLES, schemas.TITLES)
    return walk(responses, titles, materialize=True), titles


def _names(df):
    return [(r.white.username, r.black.username) for r in df.orderBy("pos").collect()]


def test_tournaments_come_from_the_smallest_key(crawl):
    c, _ = crawl
    assert sorted(r.tournament_url for r in c.tournament_links.collect()) == [f"{golden.B}/t/1"] * 2


def test_game_paths_repeat_per_path(crawl):
    c, _ = crawl
    got = [(list(r.pos), r.white.username) for r in c.game_paths().orderBy("pos").collect()]
    assert got == [
        ([0, 0, 0, 0, 0, 0], "Ann"), ([0, 0, 0, 0, 0, 1], "ghost"), ([0, 0, 0, 0, 0, 2], "bob"),
        ([3, 0, 0, 0, 0, 0], "Ann"), ([3, 0, 0, 0, 0, 1], "ghost"), ([3, 0, 0, 0, 0, 2], "bob"),
    ]
    assert _names(c.first_game_paths()) == [("Ann", "Bob"), ("ghost", "bob"), ("bob", "cy")]


def test_games_need_both_profiles(crawl):
    c, _ = crawl
    assert _names(c.kept_game_paths()) == [("Ann", "Bob"), ("bob", "cy"), ("Ann", "Bob"), ("bob", "cy")]
    stopped = crawl_jobs.stop_at_missing_profile(c)
    assert _names(stopped) == [("Ann", "Bob")]


def test_first_seen_profiles(crawl):
    c, _ = crawl
    got = first_seen(c.kept_game_paths(), c.profiles).collect()
    got = sorted(got, key=lambda r: (list(r.first_pos), r.side != "white"))
    assert [(r.name, r.side) for r in got] == [("ann", "white"), ("bob", "black"), ("cy", "black")]
    known = c.profiles.sparkSession.createDataFrame([("ann",)], "name string")
    again = first_seen(c.kept_game_paths(), c.profiles, known)
    assert sorted(r.name for r in again.collect()) == ["bob", "cy"]


def test_export_of_one_game(spark, crawl, tmp_path):
    c, titles = crawl
    top = crawl_jobs.export_dataset(c, titles, str(tmp_path), n=1)
    assert _names(top) == [("Ann", "Bob")]
    exported = read_players(spark, str(tmp_path / "players"), "json")
    assert sorted(r.username for r in exported.collect()) == ["ann", "bob"]
    games = read_matches(spark, str(tmp_path / "games"), "json").collect()
    assert [(g.white.username, g.eco) for g in games] == [("Ann", golden.M1["eco"])]


def test_rejected_documents(crawl):
    c, titles = crawl
    w = wanted_documents(c, titles).where(F.col("reason").isNotNull())
    got = {(r.url, r.stage, r.reason) for r in w.collect()}
    B = golden.B
    expected = {(f"{B}/titled/{t}", "titled", "missing") for t, _ in golden.TITLES if t not in ("GM", "WIM")}
    expected |= {
        (f"{B}/player/ghost", "profile", "missing"),
        (f"{B}/t/1/1/b", "group", "invalid_body"),
        (f"{B}/t/1/1/c", "group", "http_error"),
    }
    assert got == expected


def test_no_games(spark, golden_dir, tmp_path):
    empty = tmp_path / "matches.json"
    empty.write_text("")
    g = Graph(to_vertices(read_players(spark, f"{golden_dir}/players.json")), to_edges(read_matches(spark, str(empty))))
    assert analyses.opening_counts(g).count() == 0
    assert analyses.country_matchups_of(g).count() == 0
    assert analyses.white_cohorts(g).count() == 0
    assert analyses.outcome_shares_of(g).count() == 0
    assert {round(r.pagerank, 9) for r in analyses.player_importance(g).collect()} == {1.0}


def test_no_profiles(spark, golden_dir, tmp_path):
    empty = tmp_path / "players.json"
    empty.write_text("")
    g = Graph(to_vertices(read_players(spark, str(empty))), to_edges(read_matches(spark, f"{golden_dir}/matches.json")))
    assert triplets(g).count() == 0
    assert analyses.player_importance(g).count() == 0
    assert analyses.follower_ranking_of(g).count() == 0


def _graph_with_players(spark, golden_dir, tmp_path, players):
    path = tmp_path / "players.json"
    golden.write_jsonl(path, players)
    return Graph(to_vertices(read_players(spark, str(path))), to_edges(read_matches(spark, f"{golden_dir}/matches.json")))


def test_refetched_profile_with_more_followers(spark, golden_dir, tmp_path):
    again = dict(golden.PLAYERS[0], followers=950)
    g = _graph_with_players(spark, golden_dir, tmp_path, golden.PLAYERS + [again])
    ranking = {r.id: r.max_followers for r in analyses.follower_ranking_of(g).collect()}
    assert ranking["ann"] == 950
    matchups = [tuple(r) for r in analyses.country_matchups_of(g).collect()]
    assert matchups.count(("ann", "US", "bob", "ES")) == 4
    assert rows(analyses.white_cohorts(g), "date", "count") == [(2010, 2), (2015, 1)]
    ranks = {r.id: round(r.pagerank, 6) for r in analyses.player_importance(g).collect()}
    assert ranks == {"ann": 1.876572, "cy": 1.394801, "bob": 1.272579, "dee": 0.228024, "eve": 0.228024}
    from rookery.operators.profiles import dedupe_profiles

    p = read_players(spark, str(tmp_path / "players.json"))
    assert [r.followers for r in dedupe_profiles(p).where("player_id = 1").collect()] == [950]


def test_display_case_profile_joins_no_game(spark, golden_dir, tmp_path):
    renamed = [dict(p, username="Dee") if p["username"] == "dee" else p for p in golden.PLAYERS]
    g = _graph_with_players(spark, golden_dir, tmp_path, renamed)
    assert triplets(g).count() == 5
    assert sum(r["count"] for r in analyses.opening_counts(g).collect()) == 5
    assert sum(r["count"] for r in analyses.outcome_shares_of(g).collect()) == 7
