"""Scalar column expressions for names, URLs, game text and labels.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never ship rows to Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result words that end a game drawn: agreement, repetition, stalemate,
# insufficient material, the fifty-move rule, and timeout against insufficient
# material.
DRAW_WORDS = ("agreed", "repetition", "stalemate", "insufficient", "50move", "timevsinsufficient")

# The three results a game text can end with.
PGN_RESULT_PATTERN = r"1\. .*(1-0|0-1|1/2-1/2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def player_key(username: Column | str) -> Column:
    """Lower-cased account name: game ends are matched case-insensitively."""
    return F.lower(_col(username))


def url_tail(url: Column | str) -> Column:
    """Text after the last '/', or the whole text when there is none."""
    return F.substring_index(_col(url), "/", -1)


def opening_name(slug: Column | str) -> Column:
    """Opening slug cut before its first digit, which drops the move list.

    'Sicilian-Defense-2.Nf3' gives 'Sicilian-Defense-'; a slug starting with a
    digit gives ''.
    """
    return F.regexp_extract(_col(slug), r"^([^0-9]*)", 1)


def pgn_result(pgn: Column | str) -> Column:
    """Game result read from the move text.

    The last of '1-0', '0-1' and '1/2-1/2' on the line of the first '1. ' that
    is followed by one; matching never crosses a line break. '' when there is
    none, null for null text.
    """
    return F.regexp_extract(_col(pgn), PGN_RESULT_PATTERN, 1)


def join_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.convert_timezone(None, F.lit("UTC"), _col(ts)))


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date-time read as UTC."""
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def outcome_label(w_result: Column | str, b_result: Column | str) -> Column:
    """'white-black' result pair; null if either word is null."""
    return F.concat(_col(w_result), F.lit("-"), _col(b_result))


def chart_label(text: Column | str) -> Column:
    """Label with every '[', ']' and '.' removed."""
    return F.translate(_col(text), "[].", "")


def game_points(result: Column) -> Column:
    """Points of a result word: 1 for a win, a half for a draw, else 0."""
    return F.when(result == "win", 1.0).when(result.isin(*DRAW_WORDS), 0.5).otherwise(0.0)
