"""Games as graph edges, profiles as vertices, and the table operators on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import (
    opening_name,
    outcome_label,
    pgn_result,
    player_key,
    url_tail,
    utc_instant,
)

EDGE_COLUMNS = ("eco", "pgn", "src", "w_result", "dst", "b_result", "final_result")
VERTEX_COLUMNS = ("player_id", "id", "title", "status", "country", "followers", "is_streamer", "joined")


def to_edges(matches: DataFrame) -> DataFrame:
    """One edge per game line, from White to Black.

    src/dst are the lower-cased names, eco the opening name (URL tail cut before
    its first digit), final_result the result read from the move text. Repeated
    and all-null lines are kept. A single projection, so column pruning drops
    ``pgn`` from the scan whenever no caller uses it.
    """
    return matches.select(
        opening_name(url_tail("eco")).alias("eco"),
        F.col("pgn"),
        player_key("white.username").alias("src"),
        F.col("white.result").alias("w_result"),
        player_key("black.username").alias("dst"),
        F.col("black.result").alias("b_result"),
        pgn_result("pgn").alias("final_result"),
    )


def to_vertices(players: DataFrame) -> DataFrame:
    """One vertex per profile row: ``id`` is the stored name, case kept.

    A profile stored in display case therefore matches no lower-cased game end.
    ``country`` is cut to the code at the end of its URL.
    """
    return players.select(
        "player_id",
        F.col("username").alias("id"),
        "title",
        "status",
        url_tail("country").alias("country"),
        "followers",
        "is_streamer",
        "joined",
    )


def with_opening(edges: DataFrame, text: str = "Sicilian") -> DataFrame:
    """Edges whose opening name holds ``text`` (case-sensitive); null drops."""
    return edges.where(F.col("eco").contains(text))


def with_countries(triplets: DataFrame, white: str = "US", black: str = "ES") -> DataFrame:
    """Games where White's country is ``white`` or Black's is ``black``."""
    return triplets.where((F.col("w_country") == white) | (F.col("b_country") == black))


def without_self_play(triplets: DataFrame) -> DataFrame:
    """Drops games whose two ends are the same account."""
    return triplets.where(F.col("src") != F.col("dst"))


def joined_before(triplets: DataFrame, cutoff: str = "2015-09-12 00:00:00") -> DataFrame:
    """Games whose White registered strictly before the UTC cutoff."""
    return triplets.where(F.col("w_joined") < utc_instant(cutoff))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per key combination; null is a group of its own."""
    return df.groupBy(*keys).count()


def max_per_key(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Greatest non-null ``value`` per key (null when all are null)."""
    return df.groupBy(key).agg(F.max(value).alias(alias))


def ranked(df: DataFrame, measure: str, *tiebreak: str) -> DataFrame:
    """Full sort: measure descending, then the tie-breakers ascending, nulls last."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(t) for t in tiebreak])


def share_of_total(df: DataFrame, value: str, alias: str = "percentage") -> DataFrame:
    """Each value divided by the sum over all rows (a scalar subquery in the plan)."""
    total = df.select(F.sum(value)).scalar()
    return df.withColumn(alias, F.try_divide(F.col(value).cast("double"), total))


def side_appearances(edges: DataFrame) -> DataFrame:
    """Each edge as two appearances: (name, side, result) for White and Black.

    One scan and a generator, so counting per name needs a single shuffle.
    """
    sides = F.array(
        F.struct(F.col("src").alias("name"), F.lit("white").alias("side"), F.col("w_result").alias("result")),
        F.struct(F.col("dst").alias("name"), F.lit("black").alias("side"), F.col("b_result").alias("result")),
    )
    return edges.select(F.inline(sides))


def is_win(word: Column | str) -> Column:
    c = F.col(word) if isinstance(word, str) else word
    return F.coalesce(c == F.lit("win"), F.lit(False))


def outcome_pairs(edges: DataFrame) -> DataFrame:
    """Count of each (w_result, b_result) pair with its result label."""
    return count_by(edges, "w_result", "b_result").withColumn(
        "result", outcome_label("w_result", "b_result")
    )
