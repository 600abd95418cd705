"""Column functions: zone-explicit time text, month and day keys, and their parsers."""

from tidemark.functions.timefmt import (
    STORED_PATTERN,
    day_begin,
    day_end,
    day_key,
    format_with_pattern,
    iso_text,
    local_date,
    month_key,
    parse_day_key,
    parse_stored_text,
    split_day_key,
    stored_text,
    wall_clock_ntz,
    wall_micros,
)

__all__ = [
    "STORED_PATTERN",
    "day_begin",
    "day_end",
    "day_key",
    "format_with_pattern",
    "iso_text",
    "local_date",
    "month_key",
    "parse_day_key",
    "parse_stored_text",
    "split_day_key",
    "stored_text",
    "wall_clock_ntz",
    "wall_micros",
]
