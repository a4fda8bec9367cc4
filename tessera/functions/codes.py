"""Code, JSON, list and local-time helpers expressed as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c, mapping: Mapping, default=None) -> Column:
    """Turn codes into labels through a literal map; unknown codes give ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    out = F.try_element_at(m, _col(c))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def json_fields(c, fields: Mapping[str, str]) -> Column:
    """Parse JSON text once into a struct of the named fields, cast to the given types.

    Fields are read as text and then cast, so numbers sent as JSON strings
    ("7") and as numbers (7) both arrive; malformed text or values give NULL.
    """
    schema = ", ".join(f"`{k}` string" for k in fields)
    parsed = F.from_json(_col(c), schema)
    return F.struct(*[parsed[k].try_cast(t).alias(k) for k, t in fields.items()])


def is_valid_json(c) -> Column:
    """True when the text parses as JSON."""
    return F.get_json_object(_col(c), "$").isNotNull()


def split_list(c, sep: str = ",") -> Column:
    """A delimited list as an array without empty items."""
    return F.array_compact(F.transform(F.split(_col(c), sep), lambda x: F.when(F.trim(x) != "", F.trim(x))))


def explode_list(df: DataFrame, col: str, alias: str, sep: str | None = ",", with_position: bool = False
                 ) -> DataFrame:
    """One row per item of an array or delimited-list column; empty or NULL lists drop the row."""
    arr = split_list(col, sep) if sep is not None else F.col(col)
    if with_position:
        return df.select("*", F.posexplode(arr).alias(f"{alias}_pos", alias))
    return df.select("*", F.explode(arr).alias(alias))


def explode_zipped(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per position of parallel arrays; the shorter array wins (linear, no pairwise explode)."""
    n = F.greatest(F.least(*[F.size(c) for c in cols]), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(F.col(c), F.lit(1), n).alias(c) for c in cols])
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(zipped))


def collect_joined(df: DataFrame, keys: list[str], value: str, order: list[str], sep: str = ",",
                   distinct: bool = False) -> DataFrame:
    """Per group, the values joined into one text in an explicit order."""
    packed = F.struct(*[F.col(o) for o in order], F.col(value).cast("string").alias("_v"))
    values = F.transform(F.array_sort(F.collect_list(packed)), lambda s: s["_v"])
    return df.groupBy(*keys).agg(F.array_join(F.array_distinct(values) if distinct else values, sep).alias(value))


def decrypt_prefix(c, key: str | bytes, n: int = 6, mode: str = "ECB") -> Column:
    """Decrypt hex AES text with a caller-supplied key and keep the first ``n`` characters.

    Undecryptable text gives NULL instead of failing the job.
    """
    plain = F.try_aes_decrypt(F.unhex(_col(c)), F.lit(key), F.lit(mode))
    return F.substring(plain.cast("string"), 1, n)


def local_time(ts, country, offsets: Mapping[str, int], gap_hours: int = 0) -> Column:
    """A UTC timestamp shifted by its country's fixed offset (hours) plus ``gap_hours``.

    The result is a wall-clock timestamp without zone (``timestamp_ntz``);
    unknown countries give NULL.
    """
    off = F.try_element_at(F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))]),
                           _col(country))
    secs = F.unix_seconds(_col(ts)) + (off + gap_hours).cast("long") * 3600
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    tod = F.pmod(secs, F.lit(86400))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(tod / 3600).cast("int"),
                                F.floor(F.pmod(tod, F.lit(3600)) / 60).cast("int"), F.pmod(tod, F.lit(60)))


def local_hour_bounds(utc_hour_start: int, offsets: Mapping[str, int], gap_hours: int = 0) -> tuple[int, int]:
    """Earliest and latest local hour start (epoch seconds) over all countries for one UTC hour.

    Used to turn a local-time partition range into literal bounds the
    planner can prune with.
    """
    shifts = [(o + gap_hours) * 3600 for o in offsets.values()]
    return utc_hour_start + min(shifts), utc_hour_start + max(shifts)
