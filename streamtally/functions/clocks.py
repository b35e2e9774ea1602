"""Epoch-millisecond arithmetic on columns.

All times inside the library are ``bigint`` epoch milliseconds.  Floors use
``pmod`` so negative times round down; ``trunc_div`` truncates toward zero
like Java's integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with milliseconds and a zone offset (Z, +01:00, ...).
ISO_MS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts) -> Column:
    """Timestamp -> epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(col_(ts))


def floor_to(ms, size: int) -> Column:
    """Largest multiple of ``size`` not above ``ms``."""
    c = col_(ms)
    return c - F.pmod(c, F.lit(size))


def floor_div(ms, size: int) -> Column:
    """``ms`` divided by ``size``, rounded down."""
    c = col_(ms)
    return F.call_function("div", c - F.pmod(c, F.lit(size)), F.lit(size))


def trunc_div(a, b) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", col_(a), col_(b))


def second_timestamp(ms) -> Column:
    """Epoch ms -> timestamp of its whole second (floor), UTC."""
    return F.timestamp_seconds(floor_div(ms, 1000))


def iso_to_ms(s) -> Column:
    """ISO 8601 text with its own zone offset -> epoch ms; null if unparsable."""
    return F.unix_millis(F.try_to_timestamp(col_(s), F.lit(ISO_MS_PATTERN)))


def ms_to_iso_utc(ms) -> Column:
    """Epoch ms -> ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session zone.

    Built from integer arithmetic (a zone-free date plus the time of day), so
    no conversion through the session zone can shift it across a clock change.
    """
    c = col_(ms)
    day_ms = 86_400_000
    date = F.date_from_unix_date(floor_div(c, day_ms).cast("int")).cast("string")
    in_day = F.pmod(c, F.lit(day_ms))

    def part(unit: int, mod: int, width: int) -> Column:
        return F.lpad(F.pmod(F.call_function("div", in_day, F.lit(unit)), F.lit(mod)).cast("string"), width, "0")

    return F.concat(
        date,
        F.lit("T"),
        part(3_600_000, 24, 2),
        F.lit(":"),
        part(60_000, 60, 2),
        F.lit(":"),
        part(1000, 60, 2),
        F.lit("."),
        part(1, 1000, 3),
        F.lit("Z"),
    )


def now_ms() -> Column:
    """The query's clock: one value per query, or per micro-batch in a stream."""
    return F.unix_millis(F.current_timestamp())
