"""Event-time expressions: parsing producer time text, epoch conversions, UTC text and bucket paths.

All results are independent of the session time zone. Instants are handled as epoch
microseconds or seconds; UTC wall-clock fields come from a ``TIMESTAMP_NTZ`` built by adding the
epoch offset to 1970-01-01, which no zone setting can shift.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted producer time text: YYYY-MM-DD, 'T', hour, minute and second of one or two digits,
# an optional '.' with one to three fraction digits, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_EVENT_TIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{1,2}):(\d{1,2}):(\d{1,2})(\.(\d{1,3}))?(Z|([+-])(\d{2}):(\d{2}))$"

# The same shape as a datetime pattern: one- or two-digit time fields, optional fraction, offset.
ISO_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'H:m:s[.SSS]XXX"

# Default layout of event-time archive buckets, and of processing-time hour buckets.
HOUR_BUCKET_PATTERN = "yyyy/MM/dd/HH"
CLOCK_HOUR_PATTERN = "yyyy-MM-dd--HH"

# Pattern letters understood by bucket patterns; every other character is literal.
PATTERN_FIELDS = ("yyyy", "MM", "dd", "HH", "mm")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward minus infinity, exact on 64-bit values."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def iso_event_micros(text: Column | str) -> Column:
    """Epoch microseconds of a strict ISO event-time text, or null when it does not parse.

    The text must match :data:`ISO_EVENT_TIME` exactly (one regex test); a strict datetime
    parse then applies the offset, reads a fraction of one or two digits as tenths or
    hundredths, and rejects impossible dates and times (31 June, hour 25, second 60, offsets
    beyond 18 hours). The offset is always explicit, so the session time zone plays no part.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(ISO_EVENT_TIME_FORMAT))
    return F.when(t.rlike(ISO_EVENT_TIME), F.unix_micros(parsed))


def micros_to_seconds(micros: Column | str) -> Column:
    """Epoch seconds, rounded down, of epoch microseconds."""
    return floor_div(micros, _MICROS)


def utc_wall_from_micros(micros: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` holding the UTC wall clock of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _col(micros), _epoch_ntz())


def utc_wall_from_seconds(seconds: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` holding the UTC wall clock of epoch seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch_ntz())


def ntz_epoch_micros(ts_ntz: Column | str) -> Column:
    """Epoch microseconds of a ``TIMESTAMP_NTZ`` whose wall clock is read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts_ntz))


def epoch_micros(ts: Column | str, data_type: T.DataType) -> Column:
    """Epoch microseconds of a timestamp column of either flavour (NTZ wall clocks are UTC)."""
    if isinstance(data_type, T.TimestampNTZType):
        return ntz_epoch_micros(ts)
    return F.unix_micros(_col(ts))


def _field(ntz: Column, name: str) -> Column:
    """One zero-padded field of a ``TIMESTAMP_NTZ``; field extraction never consults a time zone."""
    extract = {"yyyy": (F.year, 4), "MM": (F.month, 2), "dd": (F.dayofmonth, 2), "HH": (F.hour, 2), "mm": (F.minute, 2), "ss": (F.second, 2)}
    fn, width = extract[name]
    return F.lpad(fn(ntz).cast("string"), width, "0")


def _format_wall(ntz: Column, pattern: str) -> Column:
    fields = "|".join(re.escape(f) for f in (*PATTERN_FIELDS, "ss"))
    parts: list[Column] = []
    pos = 0
    for m in re.finditer(fields, pattern):
        if m.start() > pos:
            parts.append(F.lit(pattern[pos : m.start()]))
        parts.append(_field(ntz, m.group(0)))
        pos = m.end()
    if pos < len(pattern):
        parts.append(F.lit(pattern[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def iso_utc_from_micros(micros: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of epoch microseconds in UTC."""
    millis = F.lpad(F.pmod(floor_div(micros, 1000), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(_format_wall(utc_wall_from_micros(micros), "yyyy-MM-ddTHH:mm:ss."), millis, F.lit("Z"))


def iso_utc_from_seconds(seconds: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.000Z`` text of epoch seconds in UTC."""
    return F.concat(_format_wall(utc_wall_from_seconds(seconds), "yyyy-MM-ddTHH:mm:ss"), F.lit(".000Z"))


def to_seconds_by_unit(time: Column | str, unit: Column | str) -> Column:
    """Epoch seconds of a number given in seconds (``unit == 's'``) or milliseconds, rounded down."""
    t = _col(time)
    return F.when(_col(unit) == F.lit("s"), t).otherwise(floor_div(t, 1000))


def format_utc_seconds(seconds: Column | str, pattern: str) -> Column:
    """Apply a bucket pattern to epoch seconds in UTC; an empty pattern gives an empty string."""
    return _format_wall(utc_wall_from_seconds(seconds), pattern)


def bucket_path(seconds: Column | str, pattern: str = HOUR_BUCKET_PATTERN, base: str = "") -> Column:
    """Archive bucket path of a record: ``base`` followed by the pattern applied to its UTC time."""
    return F.concat(F.lit(base), format_utc_seconds(seconds, pattern))
