"""Crawl jobs against a plain-Python walk of the same stored documents."""

import datetime as dt

import pytest

from rookery.plans import crawl as jobs
from tests.compare import assert_same_rows
from tests.crawl_walk import RETRYABLE, Walk


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    src = jobs.TableSource(spark, folder)
    responses = [r.asDict() for r in src.responses().collect()]
    titles = [r.asDict() for r in src.titles().collect()]
    return folder, Walk(responses, titles)


def run(spark, job, folder):
    return job(spark, folder).collect()


def test_listing(spark, case):
    folder, w = case
    assert_same_rows(run(spark, jobs.titled_player_listing, folder), w.listing)


def test_tournament_links(spark, case):
    folder, w = case
    want = [(h, t, n, p, i, u) for h, t, s, n, p, i, u in w.t_links]
    assert_same_rows(run(spark, jobs.player_tournament_links, folder), want)


def test_round_and_group_links(spark, case):
    folder, w = case
    rounds = [(t, i, r) for t, rs in w.rounds.items() for i, r in enumerate(rs)]
    groups = [(r, i, g) for r, gs in w.groups.items() for i, g in enumerate(gs)]
    assert_same_rows(run(spark, jobs.tournament_round_links, folder), rounds)
    assert_same_rows(run(spark, jobs.round_group_links, folder), groups)


def test_group_games(spark, case):
    folder, w = case
    want = [(u, i) + g for u, gs in w.games.items() for i, g in enumerate(gs)]
    assert_same_rows(run(spark, jobs.group_games_decode, folder), want)


def test_profiles(spark, case):
    folder, w = case
    assert_same_rows(run(spark, jobs.profile_decode, folder), [(u,) + p for u, p in w.profiles.items()])


def test_game_paths(spark, case):
    folder, w = case
    want = [(h, pos) + g for h, _, _, _, pos, g in w.game_paths()]
    assert_same_rows(run(spark, jobs.crawl_game_paths, folder), want)
    first = [(h, gurl, pos) + g for (h, gurl, _), (pos, g) in w.first_paths().items()]
    assert_same_rows(run(spark, jobs.crawl_game_paths_dedup, folder), first)


def test_kept_and_stopped_games(spark, case):
    folder, w = case
    kept = [(h, pos) + g for h, _, _, _, pos, g in w.kept()]
    assert_same_rows(run(spark, jobs.games_with_known_players, folder), kept)
    stop = {}
    for h, _, _, _, pos, g in w.game_paths():
        if not w.known(h, g):
            stop[h] = min(stop.get(h, pos), pos)
    until = [(h, pos) + g for h, _, _, _, pos, g in w.game_paths() if h not in stop or pos < stop[h]]
    assert_same_rows(run(spark, jobs.games_until_missing_profile, folder), until)


def test_fanout(spark, case):
    folder, w = case
    agg = {}
    for h, title, gurl, i, pos, g in w.game_paths():
        paths, titles, first = agg.get((gurl, i), (0, set(), pos))
        agg[(gurl, i)] = (paths + 1, titles | {title}, min(first, pos))
    want = [(gurl, i, n, len(t), f) for (gurl, i), (n, t, f) in agg.items()]
    assert_same_rows(run(spark, jobs.crawl_fanout_counts, folder), want)


def test_first_games_and_export(spark, case):
    folder, w = case
    kept = sorted(((pos, h, g) for h, _, _, _, pos, g in w.kept()), key=lambda r: (r[0], r[1]))[:100]
    got = run(spark, jobs.first_games_in_crawl_order, folder)
    assert [(r.host, tuple(r.pos)) for r in got] == [(h, pos) for pos, h, _ in kept]
    assert_same_rows(run(spark, jobs.crawl_dataset_export, folder), [(h,) + g + (pos,) for pos, h, g in kept])
    first = w.first_paths()
    dedup = sorted(
        ((pos, h, gurl, g) for (h, gurl, i), (pos, g) in first.items() if w.known(h, g)), key=lambda r: (r[0], r[1])
    )[:100]
    assert_same_rows(run(spark, jobs.crawl_dataset_export_dedup, folder), [(h, gurl, pos) + g for pos, h, gurl, g in dedup])


def test_first_seen(spark, case):
    folder, w = case
    kept = [(h, pos, g) for h, _, _, _, pos, g in w.kept()]
    assert_same_rows(run(spark, jobs.first_seen_profiles, folder), w.first_seen(kept))


def test_resume(spark, case):
    folder, w = case
    players = jobs.TableSource(spark, folder).players().collect()
    known = frozenset(p.username.lower() for p in players if p.username is not None)
    kept = sorted(((h, pos, g) for h, _, _, _, pos, g in w.kept()), key=lambda r: (r[1], r[0]))[:100]
    want = [r[4:] + (r[2],) for r in w.first_seen(kept, known, per_host=False)]
    assert_same_rows(run(spark, jobs.resume_crawl_export, folder), want)


def test_rejected_and_frontier(spark, case):
    folder, w = case
    wanted = w.wanted()
    assert_same_rows(run(spark, jobs.rejected_responses, folder), [(u, s, r) for u, s, r, _, _ in wanted if r])
    frontier = [(u, s, st, n) for u, s, r, st, n in wanted if st is None or st in RETRYABLE]
    assert_same_rows(run(spark, jobs.crawl_retry_frontier, folder), frontier)


def test_titled_without_profile(spark, case):
    folder, w = case
    want = set()
    for host, title, seq, name, pidx in w.listing:
        url = f"{host}/player/{name.lower()}"
        if url in w.profiles:
            continue
        r = w.latest.get(url)
        want.add((host, title, name, "missing" if r is None else "http_error" if r["status"] != 200 else "invalid_body"))
    assert_same_rows(run(spark, jobs.titled_players_without_profile, folder), sorted(want))


def test_rating_summary(spark, case):
    folder, w = case
    per = {}
    for rows in w.ratings.values():
        for game in rows:
            for name, rating, end in game:
                if rating is not None:
                    per.setdefault(name, []).append((rating, end))
    want = []
    far = dt.datetime.max
    for name, rs in per.items():
        first = min(rs, key=lambda r: (r[1] is None, r[1] or far, r[0]))[0]
        last = max(rs, key=lambda r: (r[1] is not None, r[1] or far, r[0]))[0]
        vals = [r for r, _ in rs]
        want.append((name, len(rs), first, last, min(vals), max(vals)))
    assert_same_rows(run(spark, jobs.player_rating_summary, folder), want)


def test_export_files(spark, case, tmp_path):
    import json as jsonlib
    import glob

    folder, w = case
    src = jobs.TableSource(spark, folder)
    c = jobs.walk(src.responses(), src.titles(), materialize=True)
    out = str(tmp_path / "export")
    top = jobs.export_dataset(c, src.titles(), out)
    lines = [jsonlib.loads(x) for f in glob.glob(f"{out}/games/*.json") for x in open(f)]
    assert len(lines) == top.count()
    assert all(("eco" not in g) or isinstance(g["eco"], str) for g in lines)
    players = [jsonlib.loads(x) for f in glob.glob(f"{out}/players/*.json") for x in open(f)]
    assert players and all(isinstance(p["joined"], int) for p in players)
    names = {n for g in lines for n in (g["white"]["username"].lower(), g["black"]["username"].lower())}
    assert sorted(p["username"].lower() for p in players) == sorted(names)
