"""The crawl's export: games and profiles as JSON Lines files.

Modes are those of ``rookery.sources.results``: 'replace' writes a new version,
which the table readers then take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.sources.results import write_target


def write_games(games: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Games as JSON Lines: white, black, eco, pgn; an absent eco is omitted."""
    path, mode = write_target(games.sparkSession, path, mode)
    games.select(*[f.name for f in schemas.MATCHES.fields]).write.mode(mode).json(path)


def write_profiles(profiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Profiles as JSON Lines with ``joined`` as whole epoch seconds."""
    cols = [F.unix_seconds("joined").alias("joined") if f.name == "joined" else F.col(f.name)
            for f in schemas.PLAYERS.fields]
    path, mode = write_target(profiles.sparkSession, path, mode)
    profiles.select(*cols).write.mode(mode).json(path)


def write_dataset(games: DataFrame, profiles: DataFrame, games_path: str, profiles_path: str) -> None:
    """Write both export files, replacing an earlier export to the same paths."""
    write_games(games, games_path, "replace")
    write_profiles(profiles, profiles_path, "replace")
