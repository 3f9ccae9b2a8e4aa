"""A plain-Python walk of stored crawl documents, for checking the Spark jobs.

It follows the crawl rules one document at a time over collected rows, which
is only possible because test tables are small.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

TITLED = re.compile(r"^(.*)/titled/([^/]+)$")
PROFILE = re.compile(r"^(.*)/player/([^/]+)$")
RETRYABLE = {429, 500, 502, 503, 504}


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def smallest_list(doc):
    if not isinstance(doc, dict) or not doc:
        return None
    value = doc[min(doc, key=lambda k: k.encode("utf-8"))]
    return value if isinstance(value, list) else None


def valid_game(g):
    if not isinstance(g, dict):
        return False
    for side in ("white", "black"):
        s = g.get(side)
        if not isinstance(s, dict) or not isinstance(s.get("username"), str) or not isinstance(s.get("result"), str):
            return False
    eco = g.get("eco")
    return isinstance(g.get("pgn"), str) and (eco is None or isinstance(eco, str))


def game_row(g):
    return (
        {"username": g["white"]["username"], "result": g["white"]["result"]},
        {"username": g["black"]["username"], "result": g["black"]["result"]},
        g.get("eco"),
        g["pgn"],
    )


def rating_row(g):
    def num(x):
        return x if is_int(x) else None

    end = num(g.get("end_time"))
    end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=end) if end is not None else None
    return (
        (g["white"]["username"].lower(), num(g["white"].get("rating")), end),
        (g["black"]["username"].lower(), num(g["black"].get("rating")), end),
    )


def decode_profile(status, body):
    if status != 200:
        return None
    d = parse(body)
    if not isinstance(d, dict):
        return None
    ok = (
        is_int(d.get("player_id")) and isinstance(d.get("username"), str) and isinstance(d.get("status"), str)
        and isinstance(d.get("country"), str) and is_int(d.get("followers"))
        and isinstance(d.get("is_streamer"), bool) and is_int(d.get("joined"))
        and (d.get("title") is None or isinstance(d.get("title"), str))
    )
    if not ok:
        return None
    joined = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d["joined"])
    return (d["player_id"], d["username"], d.get("title"), d["status"], d["country"], d["followers"], d["is_streamer"], joined)


class Walk:
    def __init__(self, responses, titles):
        self.count = Counter(r["url"] for r in responses)
        self.latest = {}
        for r in responses:
            cur = self.latest.get(r["url"])
            if cur is None or r["fetched_at"] > cur["fetched_at"]:
                self.latest[r["url"]] = r
        self.seq = {t["title"]: t["seq"] for t in titles}

        self.listing = []
        self.listing_ok = {}
        for url, r in self.latest.items():
            m = TITLED.match(url)
            if not m or m.group(2) not in self.seq:
                continue
            items = smallest_list(parse(r["body"])) if r["status"] == 200 else None
            self.listing_ok[url] = items is not None
            for i, e in enumerate(items or []):
                if isinstance(e, str):
                    self.listing.append((m.group(1), m.group(2), self.seq[m.group(2)], e, i))

        self.t_links = []
        for host, title, seq, name, pidx in self.listing:
            r = self.latest.get(f"{host}/player/{name}/tournaments")
            items = smallest_list(parse(r["body"])) if r and r["status"] == 200 else None
            for i, e in enumerate(items or []):
                if isinstance(e, dict) and isinstance(e.get("@id"), str):
                    self.t_links.append((host, title, seq, name, pidx, i, e["@id"]))

        self.doc_ok = {}
        self.rounds = self._links({t[6] for t in self.t_links}, "rounds")
        self.groups = self._links({u for v in self.rounds.values() for u in v}, "groups")
        self.games = {}
        self.ratings = {}
        for url in {u for v in self.groups.values() for u in v}:
            r = self.latest.get(url)
            d = parse(r["body"]) if r and r["status"] == 200 else None
            games = d.get("games") if isinstance(d, dict) else None
            ok = isinstance(games, list) and all(valid_game(g) for g in games)
            self.doc_ok[url] = ok
            if ok:
                self.games[url] = [game_row(g) for g in games]
                self.ratings[url] = [rating_row(g) for g in games]

        self.profiles = {}
        for url, r in self.latest.items():
            if PROFILE.match(url):
                p = decode_profile(r["status"], r["body"])
                if p is not None:
                    self.profiles[url] = p

    def _links(self, urls, field):
        out = {}
        for url in urls:
            r = self.latest.get(url)
            d = parse(r["body"]) if r and r["status"] == 200 else None
            items = d.get(field) if isinstance(d, dict) else None
            ok = isinstance(items, list) and all(isinstance(x, str) for x in items)
            self.doc_ok[url] = ok
            if ok:
                out[url] = items
        return out

    def group_paths(self):
        for host, title, seq, name, pidx, tidx, turl in self.t_links:
            for ridx, rurl in enumerate(self.rounds.get(turl, [])):
                for gidx, gurl in enumerate(self.groups.get(rurl, [])):
                    yield host, title, gurl, (seq - 1, pidx, tidx, ridx, gidx)

    def game_paths(self):
        for host, title, gurl, prefix in self.group_paths():
            for i, g in enumerate(self.games.get(gurl, [])):
                yield host, title, gurl, i, prefix + (i,), g

    def known(self, host, g):
        return all(f"{host}/player/{g[k]['username'].lower()}" in self.profiles for k in (0, 1))

    def kept(self):
        return [p for p in self.game_paths() if self.known(p[0], p[5])]

    def first_paths(self):
        best = {}
        for host, title, gurl, i, pos, g in self.game_paths():
            k = (host, gurl, i)
            if k not in best or pos < best[k][0]:
                best[k] = (pos, g)
        return best

    def first_seen(self, kept, known=frozenset(), per_host=True):
        first = {}
        for host, pos, g in sorted(kept, key=lambda r: (r[1], r[0])):
            for side, k in (("white", 0), ("black", 1)):
                name = g[k]["username"].lower()
                key = (host, name) if per_host else name
                if key not in first and name not in known:
                    first[key] = (host, name, pos, side)
        out = []
        for host, name, pos, side in first.values():
            p = self.profiles.get(f"{host}/player/{name}")
            if p is not None:
                out.append((host, name, pos, side) + p)
        return out

    def wanted(self):
        hosts = {TITLED.match(u).group(1) for u in self.latest if TITLED.match(u) and TITLED.match(u).group(2) in self.seq}
        w = {}

        def add(url, stage, ok):
            w.setdefault(url, (stage, ok))

        for h in hosts:
            for t in self.seq:
                u = f"{h}/titled/{t}"
                add(u, "titled", self.listing_ok.get(u, False))
        for host, title, seq, name, pidx in self.listing:
            u = f"{host}/player/{name}/tournaments"
            r = self.latest.get(u)
            add(u, "tournaments", bool(r and r["status"] == 200 and smallest_list(parse(r["body"])) is not None))
        for t in self.t_links:
            add(t[6], "tournament", self.doc_ok.get(t[6], False))
        for v in self.rounds.values():
            for u in v:
                add(u, "round", self.doc_ok.get(u, False))
        for v in self.groups.values():
            for u in v:
                add(u, "group", self.doc_ok.get(u, False))
        for host, title, gurl, _ in self.group_paths():
            for g in self.games.get(gurl, []):
                for k in (0, 1):
                    u = f"{host}/player/{g[k]['username'].lower()}"
                    add(u, "profile", u in self.profiles)
        out = []
        for url, (stage, ok) in w.items():
            r = self.latest.get(url)
            reason = "missing" if r is None else "http_error" if r["status"] != 200 else None if ok else "invalid_body"
            out.append((url, stage, reason, r["status"] if r else None, self.count.get(url, 0)))
        return out
