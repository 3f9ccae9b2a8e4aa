"""Core numbers and reach, against plain Python over the same links."""

from collections import defaultdict

import pytest

from rookery.operators.circles import core_numbers, numbered_links, reach
from rookery.plans import explore
from rookery.sources.tables import TableSource


def _links(spark, path):
    links = defaultdict(set)
    for r in TableSource(spark, path).matches().select("white.username", "black.username").toDF("a", "b").collect():
        a, b = (n.lower() if n is not None else None for n in r)
        for n in (a, b):
            if n is not None:
                links[n]
        if a is not None and b is not None and a != b:
            links[a].add(b)
            links[b].add(a)
    return links


def _cores(links):
    """Take away the account with the fewest opponents left, again and again."""
    left, core, k = {n: set(o) for n, o in links.items()}, {}, 0
    while left:
        name = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[name]))
        core[name] = k
        for other in left.pop(name):
            left[other].discard(name)
    return core


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_cores_match_peeling(spark, folder, request):
    path = request.getfixturevalue(folder)
    links = _links(spark, path)
    core = _cores(links)
    found = explore.player_cores(spark, path).collect()
    assert sorted(tuple(r) for r in found) == sorted((n, len(links[n]), core[n]) for n in links)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_reach_is_close_to_a_full_search(spark, folder, request):
    path = request.getfixturevalue(folder)
    links = _links(spark, path)
    expected = {}
    for name in links:
        ball = {name}
        for within in range(1, 5):
            ball = ball.union(*(links[n] for n in ball))
            expected[name, within] = len(ball) - 1
    found = {(r.name, r.within): r.accounts for r in explore.player_reach(spark, path).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= 0.1 * n for k, n in expected.items())


def test_a_clique_with_a_tail_and_no_games(spark):
    # made-up accounts: a to e have all played each other, then a chain
    pairs = [(a, b) for a in "abcde" for b in "abcde" if a < b] + [("e", "f"), ("f", "g"), ("h", "h"), (None, "h")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    assert {r.name: r.core for r in core_numbers(edges).collect()} == dict.fromkeys("abcde", 4) | {"f": 1, "g": 1, "h": 0}
    assert {r.name: r.accounts for r in reach(edges, 2).where("within = 2").collect()} == dict.fromkeys("abcd", 5.0) | {"e": 6.0, "f": 6.0, "g": 2.0, "h": 0.0}
    assert core_numbers(edges.limit(0)).count() == reach(edges.limit(0)).count() == 0


def test_links_hold_numbers_in_place_of_names(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "c"), (None, "a")], "src string, dst string")
    names = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "name string, id long")
    links = numbered_links(edges, names)
    assert {t for _, t in links.dtypes} == {"bigint"}
    assert sorted(tuple(r) for r in links.collect()) == [(1, 2), (2, 1), (2, 3), (3, 2)]


def test_accounts_near_their_whole_group_need_no_sketches(spark):
    # made-up accounts that have all played one busy account, whose sketch holds the whole group
    edges = spark.range(3000).selectExpr("concat('guest', id) src", "'host' dst")
    found = reach(edges, 3).where("within > 1").select("within", "accounts").distinct()
    assert sorted(tuple(r) for r in found.collect()) == [(2, 3000.0), (3, 3000.0)]
