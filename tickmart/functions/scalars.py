"""Scalar expressions of the mart and exact ordering keys for arg-min/arg-max.

``min_by``/``max_by`` with a struct ordering key plan as a sort-based
aggregate.  The keys below pack a measure and a time into one
``decimal(38,0)``, which keeps the aggregate hash-based (no per-task sort of
the input) while ordering exactly like the struct would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.functions.clock import micros

KEY = "decimal(38,0)"

# Epoch microseconds of years 0001-9999 lie within +/- 3e17; shifted by 3e17
# they fill [0, 6e17), i.e. 18 decimal digits.
_TS_SHIFT = 300_000_000_000_000_000
_TS_SPAN = 600_000_000_000_000_000
_TS_DIGITS = 10**18
# decimal(9,4) prices have unscaled values within +/- 999,999,999.
_PRICE_SHIFT = 1_000_000_000
_PRICE_DIGITS = 10**10
# bigint values shifted by 2**63 fill [0, 2**64), i.e. 20 decimal digits.
_LONG_SHIFT = 2**63
_LONG_DIGITS = 10**20


def _lit(v: int) -> Column:
    return F.lit(v).cast(KEY) if abs(v) < 10**18 else F.expr(f"CAST({v} AS {KEY})")


def ts_ascending(ts) -> Column:
    """Non-negative key growing with time."""
    return micros(ts).cast(KEY) + _lit(_TS_SHIFT)


def ts_descending(ts) -> Column:
    """Non-negative key shrinking with time (earlier is larger)."""
    return _lit(_TS_SPAN) - ts_ascending(ts)


def price_rank(price) -> Column:
    """Non-negative key growing with a decimal(9,4) price; NULL stays NULL."""
    p = F.col(price) if isinstance(price, str) else price
    return (p.cast("decimal(9,4)") * F.lit(10_000)).cast(KEY) + _lit(_PRICE_SHIFT)


def long_rank(value) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast(KEY) + _lit(_LONG_SHIFT)


def measure_then_time(measure_rank: Column, time_rank: Column) -> Column:
    """Orders by the measure, then the time; NULL when the measure is NULL."""
    return measure_rank * _lit(_TS_DIGITS) + time_rank


def time_then_price(time_rank: Column, price, null_rank: int) -> Column:
    """Orders by time, then price; a NULL price takes ``null_rank`` (0 loses a
    maximum, ``_PRICE_DIGITS - 1`` loses a minimum)."""
    return time_rank * _lit(_PRICE_DIGITS) + F.coalesce(price_rank(price), _lit(null_rank))


PRICE_NULL_LOSES_MIN = _PRICE_DIGITS - 1
PRICE_NULL_LOSES_MAX = 0


def time_then_long(time_rank: Column, value) -> Column:
    """Orders by time, then a bigint (e.g. a trade id)."""
    return time_rank * _lit(_LONG_DIGITS) + long_rank(value)


def percent_diff(opening, closing) -> Column:
    """``round(closing * 100 / opening, 2) - 100``, rounding half up.

    The ratio is rounded before 100 is subtracted, so a move from 200 to
    199.99 reads 0.00.  NULL when the opening rate is 0 or either rate is NULL.
    """
    o = F.col(opening) if isinstance(opening, str) else opening
    c = F.col(closing) if isinstance(closing, str) else closing
    ratio = F.try_divide(c * F.lit(100), o)
    return (F.round(ratio, 2) - F.lit(100)).cast("decimal(17,2)")
