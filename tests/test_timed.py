"""Strengths, daily ratings, sittings and profiles as of a game, against plain Python over the same rows."""

import bisect
import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rookery.functions.columns import DRAW_WORDS
from rookery.operators import strength
from rookery.operators.affinity import likely_next
from rookery.plans import timed
from rookery.sources.tables import TableSource

both_folders = pytest.mark.parametrize("folder", ["tables", "odd_tables"])


def _side(s):
    return (None, None, None) if s is None else (s.username and s.username.lower(), s.result, getattr(s, "rating", None) if "rating" in s else None)


def _white_score(white, black):
    if white is None or black is None:
        return None
    if (white == "win") != (black == "win"):
        return float(white == "win")
    return 0.5 if white in DRAW_WORDS and black in DRAW_WORDS else None


def _scored(rows):
    for r in rows:
        (a, wr, _), (b, br, _) = _side(r.white), _side(r.black)
        score = _white_score(wr, br)
        if a is not None and b is not None and a != b and score is not None:
            yield r, a, b, score


def _strengths(games):
    """Every account in turn takes the strength that explains its points, until none moves."""
    opponents, points = defaultdict(list), defaultdict(float)
    for _, a, b, score in games:
        opponents[a].append(b)
        opponents[b].append(a)
        points[a] += score
        points[b] += 1 - score
    s = dict.fromkeys(opponents, 1.0)
    moved = 1
    while moved > 1e-7:
        moved = 0
        for a, met in opponents.items():
            new = (points[a] + 1) / (sum(1 / (s[a] + s[b]) for b in met) + 2 / (s[a] + 1))
            moved, s[a] = max(moved, abs(new / s[a] - 1)), new
    return {a: (len(opponents[a]), points[a], s[a]) for a in s}


@both_folders
@pytest.mark.parametrize("broadcast_rows", [10**6, 1])
def test_strengths_explain_every_accounts_points(spark, folder, broadcast_rows, request):
    if broadcast_rows == 1 and folder == "tables":
        pytest.skip("the shuffled joins are covered by the other folder")
    matches = TableSource(spark, request.getfixturevalue(folder)).matches()
    expected = _strengths(_scored(matches.select("white", "black").collect()))
    found = strength.fit_strengths(strength.scored_sides(timed.to_edges(matches)), max_broadcast_rows=broadcast_rows).collect()
    assert {r.name: (r.games, r.points) for r in found} == {a: v[:2] for a, v in expected.items()}
    assert all(math.isclose(r.strength, expected[r.name][2], rel_tol=0.01) for r in found)


def test_strengths_of_a_chain_and_of_no_games(spark):
    # made-up accounts that each beat the next ten times
    rows = [(f"p{i}", f"p{i + 1}", "win", "resigned") for i in range(6) for _ in range(10)] + [("x", "x", "win", "resigned"), (None, "x", "win", "resigned")]
    games = spark.createDataFrame(rows, "src string, dst string, w_result string, b_result string")
    found = {r.name: r.strength for r in strength.fit_strengths(strength.scored_sides(games)).collect()}
    expected = _strengths([(None, a, b, 1.0) for a, b, *_ in rows[:60]])
    assert found.keys() == expected.keys() and all(math.isclose(found[a], expected[a][2], rel_tol=0.01) for a in found)
    assert strength.fit_strengths(strength.scored_sides(games.limit(0))).count() == 0


def test_pairs_of_accounts_are_summed_where_they_lie(spark):
    pairs = spark.createDataFrame([(1, 2, 3), (2, 1, 3), (2, 3, 1), (3, 2, 1)], "id long, opponent long, n long")
    values = spark.createDataFrame([(1, 1.0), (2, 10.0), (3, 100.0)], "id long, log double")
    for most in (10, 0):
        links = strength._PlacedPairs(pairs, 3, most)
        sums = links.with_opponents(links.pairs, values, "log").groupBy("id").agg({"theirs": "sum"})
        assert sorted(tuple(r) for r in sums.collect()) == [(1, 10.0), (2, 101.0), (3, 10.0)]
        assert sorted(tuple(r) for r in links.with_both(values, "log").select("id", "ours", "theirs").collect()) == [
            (1, 1.0, 10.0), (2, 10.0, 1.0), (2, 10.0, 100.0), (3, 100.0, 10.0)]
        if most:
            assert "Exchange hashpartitioning" not in sums._jdf.queryExecution().executedPlan().toString()


def _games(spark, path):
    return list({r.game_id: r for r in TableSource(spark, path).table("blitz_games").collect()}.values())


def test_ratings_follow_the_days(spark, odd_tables):
    path = odd_tables
    by_day = defaultdict(lambda: defaultdict(list))
    for r, a, b, score in _scored(_games(spark, path)):
        by_day[r.end_time.date()][a].append((b, score))
        by_day[r.end_time.date()][b].append((a, 1 - score))
    now, expected, q = defaultdict(lambda: (1500.0, 350.0)), {}, math.log(10) / 400
    for day in sorted(by_day):
        new = {}
        for a, played in by_day[day].items():
            r, d = now[a]
            spread = gain = 0
            for b, score in played:
                r2, d2 = now[b]
                g = 1 / math.sqrt(1 + 3 * (q * d2 / math.pi) ** 2)
                e = 1 / (1 + 10 ** (g * (r2 - r) / 400))
                spread += g * g * e * (1 - e)
                gain += g * (score - e)
            h = 1 / d**2 + q * q * spread
            new[a] = (r + q / h * gain, 1 / math.sqrt(h))
            expected[a, day] = (len(played), *new[a])
        now.update(new)
    found = {(r.name, r.day): (r.games, r.rating, r.deviation) for r in timed.rating_periods(spark, path).collect()}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[k], expected[k], rtol=1e-9) for k in expected)


@both_folders
def test_sittings_are_unbroken_runs_of_games(spark, folder, request):
    path = request.getfixturevalue(folder)
    seen = defaultdict(list)
    for r in _games(spark, path):
        for place, side in enumerate((r.white, r.black)):
            name, result, rating = _side(side)
            if name is not None:
                seen[name].append((r.end_time, r.game_id, place, 1.0 if result == "win" else 0.5 if result in DRAW_WORDS else 0.0, rating))
    expected = set()
    for name, rows in seen.items():
        rows.sort(key=lambda x: x[:3])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] <= dt.timedelta(minutes=30):
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            ratings = [x[4] for x in run if x[4] is not None]
            expected.add((name, run[0][0], run[-1][0], len(run), sum(x[3] for x in run), ratings[-1] - ratings[0] if ratings else None))
    found = [tuple(r) for r in timed.playing_sessions(spark, path).collect()]
    assert len(found) == len(expected) and set(found) == expected


@both_folders
def test_games_get_the_last_profile_fetched_before_their_end(spark, folder, request):
    path = request.getfixturevalue(folder)
    known = defaultdict(dict)
    for r in TableSource(spark, path).table("profile_snapshots").collect():
        known[r.username][r.fetched_at] = (r.fetched_at, r.title, r.status, r.followers)
    times = {name: sorted(rows) for name, rows in known.items() if name is not None}
    expected = set()
    for r in _games(spark, path):
        row = [r.game_id, r.end_time]
        for side in (r.white, r.black):
            name = _side(side)[0]
            at = bisect.bisect_left(times.get(name, []), r.end_time)
            row += [name, *(known[name][times[name][at - 1]] if at else (None,) * 4)]
        expected.add(tuple(row))
    found = [tuple(r) for r in timed.profile_as_of_game(spark, path).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[3] is not None for r in found)


def test_openings_taken_up_later_are_foreseen_better_than_by_popularity(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = timed.white_openings(spark, path).selectExpr("name", "eco", "end_time < cut").collect()
    games, played = Counter(eco for _, eco, early in rows if early), defaultdict(set)
    for name, eco, early in rows:
        if early:
            played[name].add(eco)
    taken_up = {(name, eco) for name, eco, early in rows if not early and name in played and eco in games} - {(n, e) for n in played for e in played[n]}
    popular = {(n, e) for n in played for e in [e for e, _ in games.most_common() if e not in played[n]][:5]}
    ranks, found = defaultdict(list), set()
    for r in timed.opening_affinity(spark, path).collect():
        assert r.eco in games and r.eco not in played[r.name]
        ranks[r.name].append(r.rank)
        found.add((r.name, r.eco))
    assert all(sorted(ranks[n]) == list(range(1, 1 + min(5, len(games) - len(played[n])))) for n in played)
    assert len(taken_up) >= 100 and len(found & taken_up) > 2 * len(popular & taken_up)


def test_few_openings_leave_few_to_take_up(spark):
    # made-up accounts: one has played everything
    rows = [("a", "x", 3), ("a", "y", 1), ("a", "z", 1), ("b", "x", 2), ("b", "y", 2), ("c", "x", 1)]
    df = spark.createDataFrame(rows, "name string, eco string, games long")
    assert sorted((r.name, r.rank) for r in likely_next(df).collect()) == [("b", 1), ("c", 1), ("c", 2)]
    assert likely_next(df.limit(0)).count() == 0
