"""Published tables: day partitions with completion markers, a run log, and boards that several sources share."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import latest_per_key
from tessera.session import scratch_path
from tessera.sources.sinks import overwrite_partitions, path_exists

MARKER = "_COMPLETE"


def _marker(spark: SparkSession, path: str, column: str, day: dt.date):
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{column}={day.isoformat()}/{MARKER}")
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), file


def publish_days(df: DataFrame, path: str, days: Sequence[dt.date], column: str = "local_day") -> None:
    """Replace the partitions of ``days`` and mark each as complete once its rows are written.

    Other days keep their rows and markers.  Replacing a partition removes its marker first,
    so a run that stops half way leaves no day that looks complete.
    """
    if not days:
        return
    overwrite_partitions(df.where(F.col(column).isin(list(days))), path, [column], expected=[{column: d} for d in days])
    for day in days:
        fs, file = _marker(df.sparkSession, path, column, day)
        fs.create(file, True).close()


def complete_days(spark: SparkSession, path: str, days: Sequence[dt.date], column: str = "local_day") -> list[dt.date]:
    """Those of ``days`` that have been published as a whole."""
    return [day for day in days for fs, file in [_marker(spark, path, column, day)] if fs.exists(file)]


def write_columns(updates: DataFrame, board: str, source: str, keys: Sequence[str], part: Column) -> None:
    """Update one source's columns of a board that several sources fill, row by row.

    Every source's columns are stored by themselves below ``board``, so a write cannot touch those of
    others and the order in which sources write does not matter.  Keys that ``updates`` lacks keep their
    values, and the same update twice changes nothing.  ``part`` puts rows into partitions,
    such as days; only partitions that an update touches are read and written again.
    """
    spark, path = updates.sparkSession, f"{board.rstrip('/')}/source={source}"
    staged = scratch_path(spark, f"board-{source}")
    updates.withColumn("_part", part.cast("string")).write.parquet(staged)
    new = spark.read.parquet(staged)
    if path_exists(spark, path):
        before = spark.read.schema(new.schema).parquet(path).join(new.select("_part").distinct(), "_part", "left_semi")
        both = before.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
        merged = scratch_path(spark, f"board-{source}-merged")
        latest_per_key(both, list(keys), [F.col("_new")]).drop("_new").write.parquet(merged)
        new = spark.read.parquet(merged)
    overwrite_partitions(new, path, ["_part"])


def read_board(spark: SparkSession, board: str, keys: Sequence[str], sources: dict[str, Sequence[str]]) -> DataFrame:
    """One row per key that any source has, with the columns of all ``sources``; null where a source has nothing."""
    columns = [c for cs in sources.values() for c in cs]
    rows = None
    for source, own in sources.items():
        path = f"{board.rstrip('/')}/source={source}"
        if path_exists(spark, path):
            part = spark.read.parquet(path).select(*keys, *own)
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        raise ValueError(f"no source has written to {board}")
    rows = rows.select(*keys, *(F.col(c) if c in rows.columns else F.lit(None).cast("bigint").alias(c) for c in columns))
    return rows.groupBy(*keys).agg(*(F.max(c).alias(c) for c in columns))
