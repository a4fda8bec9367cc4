"""Text cleaning helpers for free-text and code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c) -> Column:
    """Trim and turn every inner run of white space into one space."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def clean_code(c) -> Column:
    """Service or currency code: trimmed, single-spaced, upper case ('cash in ' -> 'CASH IN')."""
    return F.upper(collapse_spaces(c))


def normalize_reason(c) -> Column:
    """Free-text reason: trimmed, single-spaced, lower case; empty text becomes NULL."""
    cleaned = F.lower(collapse_spaces(c))
    return F.when(cleaned != "", cleaned)


def trimmed_or_null(c) -> Column:
    """Trimmed text, with empty text turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def all_digits(c) -> Column:
    return _col(c).rlike(r"^[0-9]+$")


def normalize_phone(c, country_prefix: str = "234", national_digits: int = 10) -> Column:
    """National form of a phone number.

    Non-digits are dropped, a leading ``+``/``00`` and country prefix are
    stripped, and a number of exactly ``national_digits`` digits gets the
    trunk ``0`` in front, so ``+234 803 123 4567``, ``2348031234567`` and
    ``8031234567`` all become ``08031234567``.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    no_intl = F.regexp_replace(digits, r"^00", "")
    stripped = F.when(
        no_intl.startswith(country_prefix) & (F.length(no_intl) == len(country_prefix) + national_digits),
        F.substring(no_intl, len(country_prefix) + 1, national_digits),
    ).otherwise(no_intl)
    national = F.when(F.length(stripped) == national_digits, F.concat(F.lit("0"), stripped)).otherwise(stripped)
    return F.when(national != "", national)


def reversed_key(c, width: int = 16) -> Column:
    """Row key for a key-value store: decimal digits reversed, right-padded with '0'.

    Longer keys are cut to ``width`` characters.  Reversal spreads sequential
    ids over the key space, so writes do not pile onto one region.
    """
    return F.rpad(F.reverse(_col(c).cast("string")), width, "0")


def plain_number(c) -> Column:
    """A double as plain decimal text without exponent: 0.000184 -> '0.000184', 10.0 -> '10.0'.

    The shortest text that reads back as the same double, like Python's
    ``str`` for everyday magnitudes.
    """
    digits = F.regexp_replace(_col(c).cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
