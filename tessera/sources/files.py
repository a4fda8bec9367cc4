"""Readers for raw exports and partitioned tables, and a JDBC import/export pair.

All readers take a declared schema; none infers types from the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import no_nulls_for_serving

CTRL_A = "\x01"


def scan_partitions(spark: SparkSession, path: str, start: str, end: str, schema: str | None = None,
                    day_col: str = "dt", hour_col: str | None = "hour", fmt: str = "parquet") -> DataFrame:
    """Rows of a table partitioned by day (and hour) between two partition keys, inclusive.

    ``start``/``end`` are ``yyyy-MM-dd`` or ``yyyy-MM-dd HH``; a range may
    cross midnight (``2026-03-01 22`` to ``2026-03-02 02``).  The predicate
    uses plain comparisons on the partition columns, so only matching
    directories are listed and read.
    """
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    d0, _, h0 = start.partition(" ")
    d1, _, h1 = end.partition(" ")
    day = F.col(day_col)
    cond = (day >= d0) & (day <= d1)
    if hour_col and (h0 or h1):
        hour = F.col(hour_col)
        if h0:
            cond = cond & ((day > d0) | (hour >= h0.zfill(2)))
        if h1:
            cond = cond & ((day < d1) | (hour <= h1.zfill(2)))
    return df.where(cond)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = CTRL_A, null_value: str = "\\N"
                   ) -> DataFrame:
    """Delimited text export (Ctrl-A separated by default) with a declared schema.

    Embedded delimiters are replaced by spaces on export, so no quoting is
    assumed; ``\\N`` marks NULL.
    """
    return (spark.read.schema(schema).option("sep", sep).option("nullValue", null_value)
            .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(path))


#: Marks NULL in a dump: a carriage return, which no dumped text holds.
DUMP_NULL = "\r"


def write_dump(df: DataFrame, path: str) -> None:
    """A table as text, one line a row, with fields parted by Ctrl-A.

    Line feeds, carriage returns and Ctrl-A in texts become spaces, so no value can break a line or
    shift the fields behind it, and nothing has to be quoted or escaped.
    """
    fields = [F.coalesce(F.translate(F.col(f"`{c}`").cast("string"), "\x01\n\r", "   "), F.lit(DUMP_NULL)) for c in df.columns]
    df.select(F.concat_ws(CTRL_A, *fields).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_dump(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A dump of ``write_dump`` as typed columns; ``schema`` names all fields in their order.

    Empty texts and texts that look like a mark of NULL come back as they were.  A value that is
    not of its type raises an error, and so does a line with another number of fields.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.split("value", CTRL_A, -1).alias("f"))
    fields = spark.createDataFrame([], schema).schema.fields
    whole = F.when(F.size("f") == len(fields), F.col("f")).otherwise(F.raise_error(F.lit(f"a line of {path} does not have {len(fields)} fields")))
    return lines.select(whole.alias("f")).select(*(F.nullif(F.col("f")[k], F.lit(DUMP_NULL)).cast(x.dataType).alias(x.name) for k, x in enumerate(fields)))


def read_json_lines(spark: SparkSession, path: str, schema: str, corrupt_col: str = "_corrupt_record") -> DataFrame:
    """JSON lines with a declared nested schema; malformed lines are kept in ``corrupt_col``.

    Nothing is dropped: a line that does not parse yields NULL fields and its
    raw text, so it can be quarantined.
    """
    full = f"{schema}, {corrupt_col} STRING"
    return (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_col).json(path))


def read_csv_report(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    """Quoted CSV with a header row (such as an install-attribution report).

    Large files are split over tasks.  If quoted values may hold line breaks, set ``multi_line``; each
    file is then read by one task.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).csv(path))


def write_columnar(df: DataFrame, path: str, fmt: str = "parquet", partition_cols=(), compression: str = "snappy",
                   mode: str = "overwrite") -> None:
    """Write ORC or Parquet with the given compression, optionally partitioned."""
    w = df.write.mode(mode).format(fmt).option("compression", compression)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.save(path)


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def jdbc_snapshot(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None, predicate: str | None = None) -> DataFrame:
    """Parallel full-table import: ``partitions`` range queries over ``split_col``.

    ``predicate`` (SQL text) is applied inside the source query, for example
    the created-or-updated range of an incremental import.
    """
    source = f"(SELECT * FROM {table} WHERE {predicate}) t" if predicate else table
    return spark.read.jdbc(url, source, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def incremental_predicate(day: dt.date, created: str, updated: str, epoch: bool = False) -> str:
    """SQL predicate for rows created or updated on ``day`` (UTC), for ``jdbc_snapshot``."""
    lo = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    hi = lo + dt.timedelta(days=1)
    if epoch:
        a, b = int(lo.timestamp()), int(hi.timestamp())
    else:
        a, b = f"'{lo:%Y-%m-%d %H:%M:%S}'", f"'{hi:%Y-%m-%d %H:%M:%S}'"
    return f"(({created} >= {a} AND {created} < {b}) OR ({updated} >= {a} AND {updated} < {b}))"


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
                truncate: bool = False) -> None:
    """Serving copy in a reporting database: NULLs replaced, nested values as JSON text.

    ``mode='overwrite'`` with ``truncate=True`` keeps the target table's
    definition and replaces its rows.
    """
    w = no_nulls_for_serving(df).write.mode(mode)
    if truncate:
        w = w.option("truncate", True)
    w.jdbc(url, table, properties=properties or {})


def storage_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Path, size and modification time of every file matching ``path_glob`` (contents are not read)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path_glob) \
        .select("path", "length", "modificationTime")
