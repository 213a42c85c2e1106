"""Scalar column functions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Kilotonnes per megatonne.
KT_PER_MT = 1000.0

# A roll-up passes when |total - sum of parts|, rounded to 2 places, is at most
# this amount (in the unit of the feed being checked).
DEFAULT_TOLERANCE = 0.02
DEFAULT_SCALE = 2

# Amounts are added as whole numbers and fractions, two decimals that hold every digit
# of amounts from 1e-6 up to 1e38: exact, hence independent of the order in which a
# distributed aggregation meets the rows, and rounded once when turned back into doubles.
WHOLE, FRACTION = "decimal(38,0)", "decimal(38,22)"

STATUS_OK = "OK"
STATUS_NOT_OK = "NOT OK"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(x: Column) -> tuple[Column, Column]:
    """The whole number and the fraction of an amount; no whole number where decimals cannot hold it."""
    x = x.cast("double")
    fraction = x.try_cast(FRACTION) % F.lit(1).cast("decimal(1,0)")
    return (F.coalesce(x.try_cast("bigint").cast(WHOLE), x.try_cast(WHOLE)),
            F.coalesce(fraction, F.lit(0)).cast("decimal(28,22)"))


def _joined(whole: Column, fraction: Column) -> Column:
    """Both parts as one decimal; NULL from 1e16 on, where fractions do not show in a double."""
    return whole.try_cast("decimal(16,0)") + fraction


def _totals(x, over: WindowSpec | None) -> tuple[Column, Column]:
    """Sum of non-null amounts as a decimal, where one can hold it, and as a double."""
    x = _col(x).cast("double")
    total = (lambda c: c.over(over)) if over is not None else (lambda c: c)
    whole, fraction = _parts(x)
    whole, fraction = total(F.try_sum(whole)), total(F.sum(fraction))
    within = total(F.max(F.abs(x))) < F.lit(1e38)
    rounded = F.coalesce(whole.cast("double") + fraction.cast("double"), total(F.sum(x)))
    return F.when(within, _joined(whole, fraction)), F.when(within, rounded).otherwise(total(F.sum(x)))


def exact_sum(x, over: WindowSpec | None = None) -> Column:
    """Sum of non-null amounts, computed exactly, as a double (NULL when none).

    Amounts or sums of 1e38 and more, infinite ones and NaN are added as doubles.
    ``over`` makes it a window function.
    """
    exact, rounded = _totals(x, over)
    return F.coalesce(exact.cast("double"), rounded)


def exact_avg(x) -> Column:
    """Mean of non-null amounts, computed exactly, as a double (NULL when none)."""
    exact, rounded = _totals(x, None)
    n = F.nullif(F.count(_col(x)), F.lit(0))
    mean = exact / n.cast("decimal(19,0)")
    # A decimal quotient has 21 decimals, too few digits for the smallest means.
    return F.coalesce(F.when(F.abs(mean) > F.lit(1e-4), mean.cast("double")),
                      F.coalesce(exact.cast("double"), rounded) / n)


def exact_difference(a, b) -> Column:
    """``a - b`` computed exactly, as a double."""
    (whole_a, fraction_a), (whole_b, fraction_b) = _parts(_col(a)), _parts(_col(b))
    whole, fraction = F.try_subtract(whole_a, whole_b), fraction_a - fraction_b
    return F.coalesce(_joined(whole, fraction).cast("double"), whole.cast("double") + fraction.cast("double"),
                      _col(a) - _col(b))


def difference(a, b) -> Column:
    """Signed ``a - b``; NULL when either side is NULL."""
    return _col(a) - _col(b)


def abs_difference(a, b) -> Column:
    """Size of the gap between ``a`` and ``b``."""
    return F.abs(_col(a) - _col(b))


def safe_divide(num, den) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL or the result overflows."""
    q = F.try_divide(_col(num), _col(den))
    return F.when(F.abs(q) == F.lit(float("inf")), F.lit(None).cast("double")).otherwise(q)


def round_half_away(x, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero."""
    return F.round(_col(x), places)


def status_flag(gap, tolerance: float = DEFAULT_TOLERANCE, scale: int = DEFAULT_SCALE) -> Column:
    """'OK' when |gap| rounded to ``scale`` places is at most ``tolerance``.

    A NULL gap (a missing total or missing parts) is 'NOT OK'.
    """
    rounded = F.abs(F.round(_col(gap), scale))
    return F.when(rounded <= F.lit(tolerance), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_NOT_OK))


def to_megatonnes(kt) -> Column:
    """Kilotonnes to megatonnes. Division, not multiplication by 0.001, so that
    results are the exact quotient."""
    return _col(kt) / F.lit(KT_PER_MT)


def utc_time(at) -> Column:
    """An instant's date and time in UTC, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(at).cast("timestamp_ntz"))


def utc_year(at) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_time(at)).cast("long")


def effective_year(year, at) -> Column:
    """A requested year bound; a NULL bound means the UTC calendar year of ``at``."""
    return F.coalesce(_col(year), utc_year(at))


def eq_text(a, b) -> Column:
    """Exact text equality (case and spaces count); NULL matches nothing."""
    return _col(a) == _col(b)
