"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the scan allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owned inventory: the exchange and the seller whose deliveries make a device
# measurable.  Seller ids are text and are compared as text.
OWNED_EXCHANGE_ID = 6
OWNED_SELLER_ID = "86"

# Sellers whose presence keeps a request's universe at its own start date.
LISTED_SELLERS = ("86", "88", "1", "256027", "237147", "escg8-6k2bc", "amgyk-mxvjr")

DEFAULT_PREFIX = "REQ-"

_EPOCH = "1970-01-01 00:00:00"


def ts(value: str | dt.datetime | dt.date | Column) -> Column:
    """A ``timestamp_ntz`` literal built without going through a time zone."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def in_period(col: str | Column, start, end) -> Column:
    """``start <= col <= end``, both ends included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ts(start), ts(end))


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, with no time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def _floor_div(col: Column, unit_micros: int) -> Column:
    return F.floor(col / F.lit(unit_micros))


def seconds_crossed(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second before subtracting, so 10:00:00.9 to
    10:01:01.1 is 61 seconds while 10:00:00 to 10:01:00 is 60.
    """
    return _floor_div(epoch_micros(end), 1_000_000) - _floor_div(epoch_micros(start), 1_000_000)


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed: 10:00:59 to 10:02:00 is 2 minutes."""
    return _floor_div(epoch_micros(end), 60_000_000) - _floor_div(epoch_micros(start), 60_000_000)


def hours_between_floor(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return _floor_div(epoch_micros(end) - epoch_micros(start), 3_600_000_000)


def not_true(col: str | Column) -> Column:
    """``col`` is false or null."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.eqNullSafe(F.lit(True))


def is_impression() -> Column:
    """A delivery of type 1 that was not dropped (false or unknown)."""
    return (F.col("type") == 1) & not_true("dropped")


def is_owned_inventory(
    exchange_id: int = OWNED_EXCHANGE_ID, seller_id: str = OWNED_SELLER_ID
) -> Column:
    """Delivered on owned inventory: the owned exchange or the owned seller."""
    return (F.col("exchange_id") == F.lit(exchange_id)) | (
        F.col("seller_id") == F.lit(seller_id)
    )


def first_device() -> Column:
    """First element of ``device_ids``; null when null, empty or a null element."""
    return F.get(F.col("device_ids"), 0)


def first_ad_id() -> Column:
    """Text of ``ad_ids`` before its first comma, untrimmed and case kept."""
    return F.split_part(F.col("ad_ids"), F.lit(","), F.lit(1))


# Optional sign and decimal digits, white space around them allowed.
_REQUEST_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def request_number(ticket: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Request number of a sales ticket, or null when it does not parse.

    Every occurrence of ``prefix`` is removed (case-sensitive), then the rest
    must be an optional sign and digits within the 64-bit range.
    """
    c = F.col(ticket) if isinstance(ticket, str) else ticket
    rest = F.replace(c, F.lit(prefix), F.lit(""))
    digits = F.regexp_extract(rest, _REQUEST_NUMBER, 1)
    return F.when(rest.rlike(_REQUEST_NUMBER), digits.try_cast("long"))


def day_of(col: str | Column) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def end_of_day(day: Column) -> Column:
    """Last microsecond of a date, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), day.cast("timestamp_ntz"))
