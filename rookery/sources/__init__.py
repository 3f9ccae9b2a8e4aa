"""Readers and writers: the input tables, result folders and the dataset export."""

from rookery.sources.results import read_result, write_result
from rookery.sources.tables import (
    TableSource,
    read_matches,
    read_players,
    read_table,
    stream_table,
)
from rookery.sources.workspace import work_dir

__all__ = [
    "TableSource",
    "read_matches",
    "read_players",
    "read_result",
    "read_table",
    "stream_table",
    "work_dir",
    "write_result",
]
