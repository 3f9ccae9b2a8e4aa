"""Graph algorithms against brute force; approximations against exact counts."""

import math
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import graph
from rookery.operators.graph import connected_components, hop_distance
from rookery.operators.skew import salted_join
from rookery.plans import analyses, approx
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def edge_rows(spark, folder):
    return [(r.src, r.dst, r.eco) for r in analyses.load_match_edges(spark, folder).select("src", "dst", "eco").collect()]


def undirected(edge_rows):
    adj = defaultdict(set)
    nodes = set()
    for s, d, _ in edge_rows:
        nodes.update(x for x in (s, d) if x is not None)
        if s is not None and d is not None and s != d:
            adj[s].add(d)
            adj[d].add(s)
    return nodes, adj


def test_components(spark, folder, edge_rows):
    nodes, adj = undirected(edge_rows)
    label = {}
    for n in sorted(nodes):
        if n in label:
            continue
        comp, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in comp:
                    comp.add(m)
                    todo.append(m)
        low = min(comp)
        for m in comp:
            label[m] = (low, len(comp))
    want = [(n, c, s) for n, (c, s) in label.items()]
    assert_same_rows(analyses.player_components(spark, folder).collect(), want)


def test_components_of_a_long_chain(spark):
    names = [f"p{i:03d}" for i in range(60)]
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(59)], "src string, dst string")
    got = connected_components(edges).collect()
    assert {(r.component, r.size) for r in got} == {("p000", 60)}


def test_hop_distance(spark, folder, edge_rows):
    nodes, adj = undirected(edge_rows)
    whites = Counter(s for s, _, _ in edge_rows if s is not None)
    start = min(whites, key=lambda n: (-whites[n], n))
    hops, queue = {start: 0}, deque([start])
    while queue:
        n = queue.popleft()
        for m in adj[n]:
            if m not in hops:
                hops[m] = hops[n] + 1
                queue.append(m)
    assert_same_rows(analyses.opponent_hop_distance(spark, folder).collect(), list(hops.items()))


def test_hop_distance_on_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i}", f"n{i+1}") for i in range(12)], "src string, dst string")
    start = spark.createDataFrame([("n0",)], "name string")
    got = {r.name: r.hops for r in hop_distance(edges, start).collect()}
    assert got == {f"n{i}": i for i in range(13)}


def test_salted_join_equals_plain_join(spark):
    # made-up rows: one key holds half of the big side
    big = spark.createDataFrame([("hot" if i % 2 else f"k{i % 7}", i) for i in range(400)], "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k3", "d"), (None, "e")], "k2 string, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(small, big.k == small.k2, how)
        salted = salted_join(big, small, "k", "k2", how, min_share=0.05, buckets=8)
        assert_same_rows(salted.select(*plain.columns).collect(), plain.collect())


def test_distinct_opponents_within_bound(spark, folder, edge_rows):
    exact = defaultdict(set)
    for s, d, _ in edge_rows:
        if s is not None and d is not None:
            exact[s].add(d)
    got = {r.id: r.opponents for r in approx.approx_distinct_opponents(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_distinct_players_within_bound(spark, folder, edge_rows):
    w = {s for s, _, _ in edge_rows if s is not None}
    b = {d for _, d, _ in edge_rows if d is not None}
    r = approx.approx_distinct_players(spark, folder).collect()[0]
    for est, exact in ((r.whites, len(w)), (r.blacks, len(b)), (r.players, len(w | b))):
        assert abs(est - exact) <= 0.02 * exact


def test_distinct_counts_of_a_larger_table_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.1"
    [exact] = duckdb_rows(folder, approx.APPROX_DISTINCT_PLAYERS_SQL)
    [got] = approx.approx_distinct_players(spark, folder).collect()
    for estimate, n in zip(got, exact):
        assert abs(estimate - n) <= 0.02 * n
    opponents = dict(duckdb_rows(folder, approx.APPROX_DISTINCT_OPPONENTS_SQL))
    estimates = {r.id: r.opponents for r in approx.approx_distinct_opponents(spark, folder).collect()}
    assert estimates.keys() == opponents.keys()
    for name, n in opponents.items():
        assert abs(estimates[name] - n) <= 0.05 * n


def test_distinct_counts_without_games(spark, tmp_path):
    spark.createDataFrame([], schemas.MATCHES).write.parquet(str(tmp_path / "matches.parquet"))
    spark.createDataFrame([], schemas.PLAYERS).write.parquet(str(tmp_path / "players.parquet"))
    assert [tuple(r) for r in approx.approx_distinct_players(spark, str(tmp_path)).collect()] == [(0, 0, 0)]
    assert approx.approx_distinct_opponents(spark, str(tmp_path)).collect() == []


def test_top_openings_within_bound(spark, folder, edge_rows):
    n = len(edge_rows)
    exact = Counter(e for _, _, e in edge_rows if e is not None)
    got = {r.eco: r["count"] for r in approx.approx_top_openings(spark, folder).collect()}
    for eco, c in exact.items():
        if c >= 0.01 * n:
            assert eco in got
    for eco, c in got.items():
        assert exact[eco] >= 0.005 * n
        assert abs(c - exact[eco]) <= 0.005 * n


def test_follower_quantiles_within_bound(spark, folder):
    v = analyses.load_player_vertices(spark, folder).where(F.col("followers").isNotNull())
    groups = defaultdict(list)
    for r in v.select("country", "followers").collect():
        groups[r.country].append(r.followers)
    got = {r.country: r for r in approx.approx_follower_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for country, values in groups.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, est in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol
        assert got[country].n == n


def test_triplets_same_with_and_without_broadcast(spark, tables):
    from rookery.operators.graph import triplets

    g = analyses.load_graph(spark, tables)
    cols = ["country", "followers"]
    broadcast = triplets(g, cols, ["eco"]).collect()
    salted = triplets(g, cols, ["eco"], max_broadcast_rows=0).collect()
    assert_same_rows(salted, broadcast)


def test_pagerank_same_with_and_without_broadcast(spark, tables):
    from rookery.operators.graph import page_rank

    g = analyses.load_graph(spark, tables)
    a = {r.id: round(r.pagerank, 9) for r in page_rank(g).collect()}
    b = {r.id: round(r.pagerank, 9) for r in page_rank(g, max_broadcast_rows=0, min_share=0.001).collect()}
    assert a == b


def test_components_same_with_and_without_broadcast(spark, tables, monkeypatch):
    import rookery.operators.skew as skew

    edges = analyses.load_graph(spark, tables).edges.select("src", "dst")
    broadcast = connected_components(edges).collect()
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew.balanced_join, "__defaults__", ("inner", 0, 0.01))
    salted = connected_components(edges).collect()
    assert_same_rows(salted, broadcast)


def test_rank_rounds_compare_numbers_in_place_of_names(spark, monkeypatch):
    placed = []
    keep = graph._partitioned_checkpoint
    monkeypatch.setattr(graph, "_partitioned_checkpoint", lambda df, *keys: placed.append(dict(df.dtypes)) or keep(df, *keys))
    vertices = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "unknown"), (None, "a")], "src string, dst string")
    ranks = {r.id: r.pagerank for r in graph.page_rank(graph.Graph(vertices, edges)).collect()}
    assert ranks == {"a": pytest.approx(1.0), "b": pytest.approx(1.0)}
    assert placed[0]["src"] == placed[0]["dst"] == "bigint"
