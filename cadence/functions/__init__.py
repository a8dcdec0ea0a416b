"""Column expressions: cleansing, calendar parts, keys and text tests."""

from cadence.functions.calendar import (
    calendar_parts,
    int_div,
    iso_utc_text,
    millis_to_timestamp,
    millis_to_wallclock,
    millis_to_whole_seconds,
    utc_date,
)
from cadence.functions.cleansing import (
    blank_to_null,
    int_text,
    over_width,
    round_half_away,
    truncate_utf8,
)
from cadence.functions.keys import session_second_key, sparse_id
from cadence.functions.text import location_states, mentions

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "int_div",
    "int_text",
    "iso_utc_text",
    "location_states",
    "mentions",
    "millis_to_timestamp",
    "millis_to_wallclock",
    "millis_to_whole_seconds",
    "over_width",
    "round_half_away",
    "session_second_key",
    "sparse_id",
    "truncate_utf8",
    "utc_date",
]
