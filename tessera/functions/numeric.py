"""Ratios, money and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den, scale: int = 4) -> Column:
    """``num / den`` rounded half-up; NULL when the denominator is 0 or NULL."""
    return F.round(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), scale)


def safe_ratio(num, den, scale: int = 4) -> Column:
    """Rounded rate that is 0 when undefined."""
    return F.coalesce(ratio(num, den, scale), F.lit(0.0))


def change_ratio(cur, prev, scale: int = 4) -> Column:
    """``cur / prev - 1`` rounded; NULL when ``prev`` is 0 or NULL."""
    p = _col(prev).cast("double")
    return F.round(F.when(p != 0, _col(cur).cast("double") / p - 1), scale)


def money_sum(c, precision: int = 20, scale: int = 2) -> Column:
    """Exact decimal sum; 0 over no values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(f"decimal({precision},{scale})")


def minor_to_major(c, precision: int = 20) -> Column:
    """Money in minor units (1/100) as an exact decimal of major units."""
    return (_col(c).cast("decimal(30,0)") / 100).cast(f"decimal({precision},2)")


def percent_text(c, digits: int = 2) -> Column:
    """A ratio as percent text: 0.1234 -> '12.34%'."""
    return F.concat(F.format_number(_col(c) * 100, digits), F.lit("%"))


def thousands(c, digits: int = 0) -> Column:
    """Number with thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(_col(c), digits)


def duration_text(seconds) -> Column:
    """Seconds as ``1h:2m:03s``."""
    s = _col(seconds).cast("long")
    return F.format_string("%dh:%dm:%02ds", F.floor(s / 3600), F.floor(F.pmod(s, 3600) / 60), F.pmod(s, 60))


def round_scaled(c, digits: int) -> Column:
    """Round a double half away from zero on its scaled value: ``round(x * 10^d) / 10^d``.

    Unlike ``round``, which rounds the decimal text of the double, this rounds
    the binary value, so 9.82045 (stored as 9.8204499...) gives 9.8204.
    """
    f = float(10 ** digits)
    x = _col(c).cast("double")
    return F.signum(x) * F.floor(F.abs(x) * f + 0.5) / f
