"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Records are stamped with their arrival time minus this offset (milliseconds), the event-time
# rule of the live order and price feeds.
ARRIVAL_OFFSET_MS = 5_000

PRICE_TYPE = "decimal(24,16)"
VALUE_TYPE = "decimal(38,16)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arrival_ms(ts, offset_ms: int = ARRIVAL_OFFSET_MS) -> Column:
    """Arrival-based event time: the bus append time minus the producer offset, epoch ms."""
    return F.unix_millis(col(ts)) - F.lit(offset_ms)


def window_end_ms(t_ms, size_ms: int) -> Column:
    """End of the epoch-aligned, half-open window [end - size, end) that holds ``t_ms``; null if
    64 bits can't hold it."""
    t = col(t_ms)
    return F.try_add(t, F.lit(size_ms) - F.pmod(t, F.lit(size_ms)))


def signed_quantity(quantity, side) -> Column:
    """A leg's quantity as a 64-bit integer: positive for BUY, negative for any other side
    (including null)."""
    q = F.coalesce(col(quantity).cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(col(side) == F.lit("BUY"), q).otherwise(-q)


def market_value(price, quantity) -> Column:
    """price x quantity as decimal(38,16), exact for every 64-bit quantity.

    Whole units and fraction of the price are multiplied apart, as one product would need more
    digits than a decimal has. A value beyond 10^21 is null.
    """
    p = col(price).cast(PRICE_TYPE)
    q = col(quantity).cast("decimal(19,0)")
    whole = p.cast("bigint")
    fraction = (p - whole).cast("decimal(16,16)")
    return ((whole.cast("decimal(8,0)") * q).try_cast("decimal(37,16)")
            + (fraction * q).cast("decimal(37,16)")).cast(VALUE_TYPE)


def minus(a, b) -> Column:
    """The exact difference of two values below 10^21, as decimal(38,16)."""
    return col(a).try_cast("decimal(37,16)") - col(b).try_cast("decimal(37,16)")


def utc_date(ts) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(col(ts)) / F.lit(86_400_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def text_key(*parts) -> Column:
    """Pipe-joined text key in which a null part prints as ``null``."""
    return F.concat_ws("|", *[F.coalesce(col(p), F.lit("null")) for p in parts])
