"""Small hand-made inputs whose results were worked out by hand.

All names, URLs and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

PLAYERS = [
    {"player_id": 1, "username": "ann", "title": "GM", "status": "premium", "country": "https://x.test/country/US", "followers": 900, "is_streamer": True, "joined": 1262304000},
    {"player_id": 2, "username": "bob", "status": "basic", "country": "https://x.test/country/ES", "followers": 50, "is_streamer": False, "joined": 1442015999},
    {"player_id": 3, "username": "cy", "title": "WIM", "status": "premium", "country": "https://x.test/country/NO", "followers": 900, "is_streamer": False, "joined": 1442016000},
    {"player_id": 4, "username": "dee", "status": "basic", "country": "https://x.test/country/US", "followers": 0, "is_streamer": False, "joined": 1293839999},
    {"player_id": 5, "username": "eve", "status": "basic", "country": "https://x.test/country/IN", "followers": 7, "is_streamer": False, "joined": 1199145600},
]


def _game(w, wr, b, br, eco, pgn):
    g = {"white": {"username": w, "result": wr}, "black": {"username": b, "result": br}}
    if eco is not None:
        g["eco"] = eco
    if pgn is not None:
        g["pgn"] = pgn
    return g


M1 = _game("Ann", "win", "Bob", "resigned", "https://x.test/openings/Sicilian-Defense-2.Nf3", '[Result "1-0"]\n\n1. e4 c5 2. Nf3 1-0')
M3 = _game("bob", "timeout", "cy", "win", "https://x.test/openings/Sicilian-Defense", "1. e4 c5 0-1")
M4 = _game("cy", "agreed", "ann", "agreed", "https://x.test/openings/Sicilian-Defense-Open...3.d4", "1. e4 c5 1/2-1/2")
M5 = _game("ann", "win", "ann", "resigned", None, '[Result "1-0"]\n\n1-0')
M6 = _game("ghost", "win", "bob", "checkmated", "https://x.test/openings/French-Defense-2.d4", "1. e4 e6\n2. d4 1-0")
M7 = _game("dee", "resigned", "cy", "win", "https://x.test/openings/Closed-Sicilian-Defense", "1. e4 c5 2. Nc3 0-1")
MATCHES = [M1, M1, M3, M4, M5, M6, M7]


def write_jsonl(path, rows) -> None:
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


B = "https://x.test/pub"
TITLES = [("GM", 1), ("WGM", 2), ("IM", 3), ("WIM", 4), ("FM", 5), ("WFM", 6), ("CM", 7), ("WCM", 8)]


def _profile_body(p):
    return json.dumps({**p, "avatar": "https://img.test/a.png"})


def crawl_responses():
    """The stored fetches of a small crawl: (url, status, body, fetched_at)."""
    m7_without_pgn = {k: v for k, v in M7.items() if k != "pgn"}
    docs = [
        (f"{B}/titled/GM", 200, json.dumps({"players": ["ann"]})),
        (f"{B}/titled/WIM", 200, json.dumps({"players": ["cy"]})),
        (f"{B}/player/ann/tournaments", 200, json.dumps({"open": [{"@id": f"{B}/t/2"}], "done": [{"@id": f"{B}/t/1"}]})),
        (f"{B}/player/cy/tournaments", 200, json.dumps({"done": [{"@id": f"{B}/t/1"}]})),
        (f"{B}/t/1", 200, json.dumps({"rounds": [f"{B}/t/1/1"]})),
        (f"{B}/t/1/1", 200, json.dumps({"groups": [f"{B}/t/1/1/a", f"{B}/t/1/1/b", f"{B}/t/1/1/c"]})),
        (f"{B}/t/1/1/a", 200, json.dumps({"games": [M1, M6, M3]})),
        (f"{B}/t/1/1/b", 200, json.dumps({"games": [M4, m7_without_pgn]})),
        (f"{B}/t/1/1/c", 404, ""),
    ] + [(f"{B}/player/{p['username']}", 200, _profile_body(p)) for p in PLAYERS[:3]]
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    return [(u, s, b, t0 + dt.timedelta(minutes=i)) for i, (u, s, b) in enumerate(docs)]
