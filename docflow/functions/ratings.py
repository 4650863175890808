"""Column expressions for rating values and the click/watch event label.

The recommender labels a rating as a ``click`` when the rating truncated
toward zero is at most 2, and as a ``watch`` otherwise. For finite numbers
``int(r) <= 2`` is the same as ``r < 3``, so 2.5 and 2.999 are clicks.
Null, NaN and infinite ratings have no label: strict mode fails the job on
them, lenient mode gives a null label. All expressions are built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK = "click"
WATCH = "watch"
# Largest truncated rating that still counts as a click.
CLICK_MAX_TRUNCATED = 2
# Bounds of the rating scale (half stars).
RATING_MIN = 0.5
RATING_MAX = 5.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to_long(c: str | Column) -> Column:
    """Convert to an integer, truncating toward zero (null when not finite). Beyond 62 bits it stays at that bound."""
    c = _col(c)
    return F.when(is_finite(c), F.greatest(F.least(c, F.lit(2.0**62)), F.lit(-(2.0**62))).cast("long"))


def at_most(c: str | Column, threshold: float) -> Column:
    """Inclusive comparison with a constant."""
    return _col(c) <= F.lit(threshold)


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def is_usable(c: str | Column) -> Column:
    """A finite rating on the scale's range, 0.5 to 5.0 inclusive."""
    c = _col(c)
    return F.coalesce(is_finite(c) & c.between(RATING_MIN, RATING_MAX), F.lit(False))


def event_label(
    c: str | Column,
    strict: bool = False,
    click_max: int = CLICK_MAX_TRUNCATED,
    labels: tuple[str, str] = (CLICK, WATCH),
) -> Column:
    """``click`` when trunc(rating) <= click_max, else ``watch``.

    labels: the (at or below, above) label pair.
    strict: fail the job on a null, NaN or infinite rating instead of
    returning a null label. A bare ``when(r < 3)`` would silently call
    such ratings ``watch``; this never does.
    """
    c = _col(c)
    labelled = F.when(at_most(truncate_to_long(c), click_max), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    if strict:
        return F.when(
            ~is_finite(c),
            F.raise_error(F.concat(F.lit("invalid rating: "), F.coalesce(c.cast("string"), F.lit("null")))),
        ).otherwise(labelled)
    return F.when(is_finite(c), labelled)


def utc_date_of_epoch(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))
