"""Column expressions shared by the jobs.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every date text in the raw exports: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

MICROS_PER_DAY = 86_400_000_000
EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Strictly parse 'YYYY-MM-DD HH:MM:SS' text to ``timestamp_ntz``; anything else is NULL.

    The layout check rejects shapes such as '2021-7-4 9:05' that a lenient cast would
    accept; ``try_cast`` then rejects impossible days such as '2022-02-30 10:15:00'.
    """
    c = col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days, rounded down: one hour early is -1, 23 hours late is 0."""
    return F.floor(micros_between(start, end) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def non_negative(c: Column) -> Column:
    """The value when it is at least 0, else NULL."""
    return F.when(c >= 0, c)


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL if any coordinate is NULL."""
    phi1, phi2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = F.radians(col(lat2) - col(lat1))
    dlmb = F.radians(col(lng2) - col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def ratio_if_positive(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den > 0``, else NULL."""
    return F.when(col(den) > 0, col(num) / col(den))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` when ``den > 0``, else 0."""
    return F.when(col(den) > 0, col(num) / col(den)).otherwise(F.lit(0.0))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (NULL counts as 0)."""
    return F.when(cond, 1).otherwise(0)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even, on the binary value."""
    scale = float(10 ** places)
    return F.rint(col(c) * scale) / scale


def title_words(c: str | Column) -> Column:
    """'credit_card' -> 'Credit Card': underscores to blanks, each word capitalised."""
    return F.initcap(F.replace(col(c), F.lit("_"), F.lit(" ")))


def band_right_closed(c: str | Column, edges: Sequence[float], labels: Sequence[str],
                      low: float | None = None) -> Column:
    """Label by right-closed bands ``(e[i-1], e[i]]``.

    ``labels`` has one more entry than ``edges``: the last label holds values above the
    last edge. With ``low`` set, values at or below it get no band (NULL).
    """
    c = col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c <= edge, label) if expr is None else expr.when(c <= edge, label)
    expr = expr.when(c > edges[-1], labels[len(edges)])
    if low is not None:
        return F.when(c > low, expr)
    return expr


def band_left_closed(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by left-closed bands ``[e[i-1], e[i])``; the last label holds values at or above the last edge."""
    c = col(c)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < edge, label) if expr is None else expr.when(c < edge, label)
    return expr.when(c >= edges[-1], labels[len(edges)])


def hex_digit_value(c: str | Column) -> Column:
    """Integer value (0-15) of the last hexadecimal character of a text id."""
    return F.conv(F.substring(col(c), -1, 1), 16, 10).cast("int")


def seeded_unit_hash(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key text and the seed.

    Uses the first 8 hex digits of md5(seed || ':' || key), so any engine with md5
    assigns the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))
