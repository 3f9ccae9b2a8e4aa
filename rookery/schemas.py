"""Declared schemas of the tables the library reads and writes.

Schemas are always declared, never inferred: a JSON Lines file read with one of
these keeps unreadable lines as all-null rows instead of failing the scan.
"""

from pyspark.sql import types as T

SIDE = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("result", T.StringType()),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("white", SIDE),
        T.StructField("black", SIDE),
        T.StructField("eco", T.StringType()),
        T.StructField("pgn", T.StringType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("followers", T.LongType()),
        T.StructField("is_streamer", T.BooleanType()),
        T.StructField("joined", T.TimestampType()),
    ]
)

# The same profile record as stored on disk by the dataset export: ``joined`` is
# whole epoch seconds.
PLAYERS_ON_DISK = T.StructType(
    [f if f.name != "joined" else T.StructField("joined", T.LongType()) for f in PLAYERS.fields]
)

RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TITLES = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("seq", T.IntegerType()),
    ]
)

def _timed_side() -> T.StructType:
    fields = [("username", T.StringType()), ("rating", T.LongType()), ("result", T.StringType())]
    return T.StructType([T.StructField(*f) for f in fields])


# Finished games of an archive, with their end time and the players' ratings.
BLITZ_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("white", _timed_side()),
        T.StructField("black", _timed_side()),
        T.StructField("eco", T.StringType()),
    ]
)

# Profiles as fetched over time.
PROFILE_SNAPSHOTS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("followers", T.LongType()),
    ]
)

TABLES = {
    "matches": MATCHES,
    "players": PLAYERS,
    "responses": RESPONSES,
    "titles": TITLES,
    "blitz_games": BLITZ_GAMES,
    "profile_snapshots": PROFILE_SNAPSHOTS,
}

# Result folders written by the report job and read back by the chart job.
OPENING_COUNTS = T.StructType(
    [T.StructField("eco", T.StringType()), T.StructField("count", T.LongType())]
)
COHORTS = T.StructType(
    [T.StructField("date", T.LongType()), T.StructField("count", T.LongType())]
)
OUTCOME_SHARES = T.StructType(
    [
        T.StructField("w_result", T.StringType()),
        T.StructField("b_result", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("result", T.StringType()),
    ]
)
