"""Column expressions used across the library."""

from rookery.functions.columns import (
    DRAW_WORDS,
    chart_label,
    join_year,
    opening_name,
    outcome_label,
    pgn_result,
    player_key,
    url_tail,
    utc_instant,
)
from rookery.functions.json import (
    is_json_type,
    json_array,
    json_doc,
    json_field,
    json_smallest_key_list,
)

__all__ = [
    "DRAW_WORDS",
    "chart_label",
    "is_json_type",
    "join_year",
    "json_array",
    "json_doc",
    "json_field",
    "json_smallest_key_list",
    "opening_name",
    "outcome_label",
    "pgn_result",
    "player_key",
    "url_tail",
    "utc_instant",
]
