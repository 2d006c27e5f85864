"""Column expressions shared by the jobs (keys, text folding, small lookups)."""

from laneform.functions.columns import (  # noqa: F401
    fold_width, no_spaces, race_code, race_seconds, race_ts_from, race_url,
    meet_slot, passes, ticket_string, wind_direction,
)
