"""Zone-explicit rendering and parsing of instants, built from native Spark expressions.

Every function here starts from the epoch value of an instant and an explicit zone name, so
the text it produces does not depend on the session time zone or on the machine's zone.
All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# Layout of stored time text: date, a space, 24-hour time and three fraction digits.
STORED_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
STORED_TEXT_REGEX = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})\z"
# Start and length of its year, month, day, hour, minute, second and milliseconds.
STORED_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2), (21, 3))

UTC_NAMES = frozenset({"UTC", "Z", "Etc/UTC", "GMT", "+00:00"})


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(ts: Column | str, zone: str = "UTC") -> Column:
    """Epoch microseconds of the wall clock that instant `ts` shows in `zone`, read as UTC."""
    ts = as_column(ts)
    if zone in UTC_NAMES:
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def _split(wm: Column) -> tuple[Column, Column]:
    """Split wall-clock micros into (local date, millisecond of the day)."""
    tod = F.pmod(wm, F.lit(MICROS_PER_DAY))
    days = ((wm - tod) / F.lit(MICROS_PER_DAY)).cast("int")
    ms_of_day = F.floor(tod / F.lit(1000)).cast("long")
    return F.date_from_unix_date(days), ms_of_day


def _clock_text(ms_of_day: Column, with_millis: bool = True) -> Column:
    """Time of day as text. Its digits are those of one number, HHmmssSSS."""
    h = F.floor(ms_of_day / F.lit(3_600_000))
    m = F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / F.lit(60_000))
    number = h * F.lit(10_000_000) + m * F.lit(100_000) + F.pmod(ms_of_day, F.lit(60_000))
    digits = F.lpad(number.cast("string"), 9, "0")
    parts = [F.substring(digits, 1, 2), F.lit(":"), F.substring(digits, 3, 2), F.lit(":"), F.substring(digits, 5, 2)]
    return F.concat(*parts, *[F.lit("."), F.substring(digits, 7, 3)] * with_millis)


def stored_text(ts: Column | str, zone: str = "UTC") -> Column:
    """`yyyy-MM-dd HH:mm:ss.SSS` wall-clock text of `ts` in `zone`; finer digits are cut. A null
    makes every part null, and without a condition Spark computes shared parts once."""
    day, ms = _split(wall_micros(ts, zone))
    return F.concat(day.cast("string"), F.lit(" "), _clock_text(ms))


def iso_text(ts: Column | str, zone: str = "UTC", literal_utc_suffix: bool = False) -> Column:
    """ISO text `yyyy-MM-ddTHH:mm:ss.SSS+hhmm` of the wall clock in `zone` with its true offset.

    `literal_utc_suffix=True` prints `+0000` whatever the zone, reproducing the legacy form
    that labels local time as UTC.
    """
    ts = as_column(ts)
    wm = wall_micros(ts, zone)
    day, ms = _split(wm)
    if literal_utc_suffix or zone in UTC_NAMES:
        offset = F.lit("+0000")
    else:
        minutes = ((wm - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
        sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
        mabs = F.abs(minutes)
        offset = F.format_string(
            "%s%02d%02d", sign, F.floor(mabs / F.lit(60)).cast("int"), F.pmod(mabs, F.lit(60))
        )
    text = F.concat(day.cast("string"), F.lit("T"), _clock_text(ms), offset)
    return F.when(ts.isNotNull(), text)


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of instant `ts` in `zone`."""
    ts = as_column(ts)
    day, _ = _split(wall_micros(ts, zone))
    return F.when(ts.isNotNull(), day)


def month_key(ts: Column | str, zone: str = "UTC") -> Column:
    """`yyyyMM` of the month in which instant `ts` falls in `zone`; null stays null."""
    d = local_date(ts, zone)
    return F.when(d.isNotNull(), F.format_string("%04d%02d", F.year(d), F.month(d)))


def day_key(ts: Column | str, zone: str = "UTC") -> Column:
    """`yyyyMMdd` of the day on which instant `ts` falls in `zone`."""
    d = local_date(ts, zone)
    return F.when(d.isNotNull(), F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d)))


def wall_clock_ntz(ts: Column | str, zone: str = "UTC") -> Column:
    """The wall clock of `ts` in `zone` as a `timestamp_ntz` value."""
    ts = as_column(ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", wall_micros(ts, zone), epoch)


def _pattern_tokens(pattern: str) -> list[tuple[str, str]] | None:
    """Split a datetime pattern into (letter run) and (literal) tokens; None if a letter
    outside y, M, d, H, m, s, S appears."""
    tokens: list[tuple[str, str]] = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            j = pattern.find("'", i + 1)
            j = len(pattern) if j < 0 else j
            tokens.append(("lit", pattern[i + 1 : j] if j > i + 1 else "'"))
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < len(pattern) and pattern[j] == ch:
                j += 1
            if ch not in "yMdHmsS":
                return None
            tokens.append((ch, pattern[i:j]))
            i = j
        else:
            tokens.append(("lit", ch))
            i += 1
    return tokens


def format_with_pattern(ts: Column | str, pattern: str, zone: str = "UTC") -> Column:
    """Render `ts` with a caller-given datetime pattern from its wall clock in `zone`.

    Year, month, day, hour, minute, second and fraction letters are rendered from the wall
    clock's numeric fields, so the text never depends on the session zone and fractions are
    cut rather than rounded. Patterns with other letters are formatted by `date_format` on a
    `timestamp_ntz` wall clock, which Spark routes through the session zone: exact except for
    wall clocks inside a daylight-saving gap of that zone.
    """
    ts = as_column(ts)
    tokens = _pattern_tokens(pattern)
    if tokens is None:
        return F.when(ts.isNotNull(), F.date_format(wall_clock_ntz(ts, zone), pattern))
    wm = wall_micros(ts, zone)
    day, ms_of_day = _split(wm)
    micros = F.pmod(wm, F.lit(1_000_000))
    fields = {
        "y": F.year(day),
        "M": F.month(day),
        "d": F.dayofmonth(day),
        "H": F.floor(ms_of_day / F.lit(3_600_000)).cast("int"),
        "m": F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / F.lit(60_000)).cast("int"),
        "s": F.floor(F.pmod(ms_of_day, F.lit(60_000)) / F.lit(1000)).cast("int"),
    }
    parts = []
    for kind, text in tokens:
        if kind == "lit":
            parts.append(F.lit(text))
        elif kind == "S":
            digits = F.format_string("%06d", micros)
            parts.append(F.rpad(F.substring(digits, 1, len(text)), len(text), "0"))
        elif kind == "y" and len(text) == 2:
            parts.append(F.format_string("%02d", F.pmod(fields["y"], F.lit(100))))
        else:
            width = max(len(text), 1)
            parts.append(F.format_string(f"%0{width}d", fields[kind]))
    return F.when(ts.isNotNull(), F.concat(*parts))


def instant_from_parts(y, mo, d, h, mi, s, ms, zone: str = "UTC") -> Column:
    """Instant of a wall clock in `zone`; null when the parts name no real date or time."""
    millis = (s * F.lit(1000) + ms).cast("decimal(10,0)")
    valid_secs = s < F.lit(60)
    secs = F.when(valid_secs, (millis / F.lit(1000)).cast("decimal(8,6)"))
    return F.when(valid_secs, F.try_make_timestamp(y, mo, d, h, mi, secs, F.lit(zone)))


def parse_stored_text(text: Column | str, zone: str = "UTC") -> Column:
    """Instant of `yyyy-MM-dd HH:mm:ss.SSS` wall-clock text in `zone`.

    Text that does not match the layout, or that names no real date or time (such as
    30 February or second 60), gives null instead of rolling over into the next unit.
    """
    text = as_column(text)
    # In matching text every part has its place, so one match serves all of them.
    parts = [F.substring(text, start, length).cast("int") for start, length in STORED_PARTS]
    matched = text.rlike(STORED_TEXT_REGEX)
    return F.when(matched, instant_from_parts(*parts, zone=zone))


def day_begin(day: Column | str, zone: str = "UTC") -> Column:
    """First instant (00:00:00.000 local) of the calendar date `day` in `zone`."""
    day = as_column(day)
    zero = F.lit(0)
    return instant_from_parts(F.year(day), F.month(day), F.dayofmonth(day), zero, zero, zero, zero, zone)


def day_end(day: Column | str, zone: str = "UTC") -> Column:
    """Last millisecond (23:59:59.999 local) of the calendar date `day` in `zone`."""
    day = as_column(day)
    nxt = day_begin(F.date_add(day, 1), zone)
    return F.timestamp_add("MILLISECOND", F.lit(-1), nxt)


def parse_day_key(key: Column | str) -> Column:
    """Date of a `yyyyMMdd` key; null for text that names no real date."""
    key = as_column(key)
    ok = key.rlike(r"\A\d{8}\z")
    y = F.substring(key, 1, 4).cast("int")
    m = F.substring(key, 5, 2).cast("int")
    d = F.substring(key, 7, 2).cast("int")
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def split_day_key(key: Column | str) -> dict[str, Column]:
    """Year text and month and day numbers of a `yyyyMMdd` key."""
    key = as_column(key)
    return {
        "year": F.substring(key, 1, 4),
        "month": F.substring(key, 5, 2).cast("int"),
        "day": F.substring(key, 7, 2).cast("int"),
    }
