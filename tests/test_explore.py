"""Opening lines and circles of opponents over hand-worked rows."""

from pyspark.sql import functions as F

from rookery.plans.explore import count_triangles, game_moves, opening_lines

MATCHES = "white struct<username:string,result:string>, black struct<username:string,result:string>, eco string, pgn string"


def _game(pgn, white="win", black="resigned"):
    return ("a", white), ("b", black), None, pgn


def test_moves_leave_out_tags_comments_numbers_and_result(spark):
    texts = [
        '[Event "Test [1. e4]"]\r\n  \r\n1. e4 {[%clk 0:01:00] 1. d4} 1... e5\n2.Nf3 Nc6 1/2-1/2',
        "1. e4 *",
        "[White \"x\"]",
        "",
        None,
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, pgn string")
    found = {r.i: r.moves for r in rows.select("i", game_moves(F.col("pgn")).alias("moves")).collect()}
    assert found == {0: ["e4", "e5", "Nf3", "Nc6"], 1: ["e4"], 2: [], 3: [], 4: None}


def test_lines_grow_past_one_pass_and_stop_where_too_few_games_go_on(spark):
    long = " ".join(f"m{i}" for i in range(20))
    games = [_game(long), _game(long, "resigned", "win"), _game("m0 x"), _game("y", None, None), _game("1-0"), _game(None)]
    lines = opening_lines(spark.createDataFrame(games, MATCHES), games_per_line=2).collect()
    assert {r.ply: (r.games, r.white_wins, r.black_wins) for r in lines} == {1: (3, 2, 1)} | {k: (2, 1, 1) for k in range(2, 21)}
    assert max(lines, key=lambda r: r.ply).line == long
    assert opening_lines(spark.createDataFrame([], MATCHES)).count() == 0


def test_triangles_count_each_trio_once_for_each_member(spark):
    # a, b and c have all met, d met only a; e met nobody else and f a nameless opponent
    games = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "e"), ("f", None)]
    found = {r.name: tuple(r)[1:] for r in count_triangles(spark.createDataFrame(games, "src string, dst string")).collect()}
    assert found == {"a": (3, 1, 1 / 3), "b": (2, 1, 1.0), "c": (2, 1, 1.0), "d": (1, 0, None), "e": (0, 0, None), "f": (0, 0, None)}
