"""Join patterns of the warehouse beyond plain equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def anti_join(a: DataFrame, b: DataFrame, keys: Sequence[str], null_aware: bool = False) -> DataFrame:
    """Rows of ``a`` without a match in ``b``.

    ``null_aware=True`` gives SQL ``NOT IN`` semantics for one key: a NULL
    on either side means "unknown", so a NULL in ``b`` removes every row and
    a NULL key in ``a`` is never kept.
    """
    if not null_aware:
        return a.join(b.select(*keys), list(keys), "left_anti")
    if len(keys) != 1:
        raise ValueError("null-aware anti join takes one key")
    k = keys[0]
    query = f"SELECT * FROM {{a}} WHERE `{k}` NOT IN (SELECT `{k}` FROM {{b}})"
    return a.sparkSession.sql(query, a=a, b=b.select(k))


def flag_exists(a: DataFrame, b: DataFrame, keys: Sequence[str], flag: str = "exists") -> DataFrame:
    """All rows of ``a`` with a boolean telling whether the key occurs in ``b`` (``b`` deduplicated first)."""
    marks = b.select(*keys).distinct().withColumn(flag, F.lit(True))
    return a.join(marks, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def join_time_bucket(a: DataFrame, b: DataFrame, a_time: str, b_time: str, width_s: int, keys: Sequence[Column],
                     how: str = "left") -> DataFrame:
    """Equi-join on extra keys plus the ``width_s`` bucket of each side's epoch-second time."""
    ab = a.withColumn("_bucket", F.floor(F.col(a_time) / width_s))
    bb = b.withColumn("_bucket_b", F.floor(F.col(b_time) / width_s))
    cond = ab["_bucket"] == bb["_bucket_b"]
    for k in keys:
        cond = cond & k
    return ab.join(bb, cond, how).drop("_bucket", "_bucket_b")


def join_snapshot(fact: DataFrame, dim: DataFrame, keys: Sequence[str], fact_day: str, dim_day: str,
                  floor_day: Column | None = None) -> DataFrame:
    """Join each fact row to the dimension snapshot of its own day.

    Days before the first snapshot (``floor_day``) use that first snapshot.
    The join stays an equi-join on (keys, snapshot day).
    """
    day = F.col(fact_day) if floor_day is None else F.greatest(F.col(fact_day), floor_day)
    f = fact.withColumn("_snap_day", day)
    d = dim.withColumnRenamed(dim_day, "_snap_day")
    return f.join(d, [*keys, "_snap_day"], "left").drop("_snap_day")


def valid_ranges(versions: DataFrame, keys: Sequence[str], time: str, day: Column) -> DataFrame:
    """The version that holds for each stretch of days: ``versions`` with valid_from and valid_until (exclusive).

    On a day with several versions the latest holds, and a day without one uses the day before.
    Days before all versions use the earliest.  valid_from is null for the first stretch,
    valid_until for the last.
    """
    order = Window.partitionBy(*keys).orderBy(time)
    v = versions.withColumn("_day", day)
    v = v.withColumn("_next", F.lead("_day").over(order)).withColumn("_first", F.row_number().over(order) == 1)
    before = F.when(F.col("_first"), F.struct(F.lit(None).cast("date").alias("valid_from"), F.col("_day").alias("valid_until")))
    own = F.when(F.col("_next").isNull() | (F.col("_next") > F.col("_day")), F.struct(F.col("_day").alias("valid_from"), F.col("_next").alias("valid_until")))
    return v.withColumn("_range", F.explode(F.array_compact(F.array(before, own)))).select(*versions.columns, "_range.*")


def join_valid(fact: DataFrame, ranges: DataFrame, keys: Sequence[str], day: Column) -> DataFrame:
    """All rows of ``fact`` with the columns of the version that holds on their day; null without a version or a day."""
    f = fact.withColumn("_on", day)
    r = ranges.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in ranges.columns))
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    holds = (F.col("valid_from").isNull() | (F.col("_on") >= F.col("valid_from"))) & (F.col("valid_until").isNull() | (F.col("_on") < F.col("valid_until")))
    return f.join(r, reduce(Column.__and__, [*same, holds]), "left").drop("_on", "valid_from", "valid_until", *(f"_{k}" for k in keys))
