"""Idempotent writers: partition replacement, serving copies, upserts, exports.

Every writer here can be rerun with the same input and leaves the same
table behind.  Checks run before anything is written, so a failed check
never publishes bad rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import assert_unique, latest_per_key
from tessera.session import local_path, scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], unique_keys: Sequence[str] | None = None,
                         fmt: str = "parquet", expected: Sequence[dict] | None = None,
                         files_per_partition: int | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    Other partitions are untouched, and rerunning replaces the same
    partitions again.  ``unique_keys`` are checked first.  ``expected`` lists
    partition values (dicts) that must be replaced even when ``df`` has no row
    for them: those partitions are emptied, so a rerun that yields no rows does
    not leave stale data behind.  ``files_per_partition`` bounds the number of
    files each partition gets.  Where rows are looked at more than once, ``df`` is
    computed once and kept in the working folder.
    """
    if unique_keys or expected:
        staged = scratch_path(df.sparkSession, "publish")
        df.write.format(fmt).save(staged)
        df = df.sparkSession.read.schema(df.schema).format(fmt).load(staged)
    if unique_keys:
        assert_unique(df, unique_keys, what=path)
    out = df
    if files_per_partition:
        # Hash by partition columns plus a spread key: each output partition
        # gets at most ``files_per_partition`` files.
        spread = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition))
        out = out.repartition(*partition_cols, spread)
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_cols).format(fmt))
    writer.save(path)
    if expected:
        present = {tuple(str(r[c]) for c in partition_cols)
                   for r in df.select(*partition_cols).distinct().collect()}
        empty = df.limit(0).drop(*partition_cols)
        for part in expected:
            key = tuple(str(part[c]) for c in partition_cols)
            if key in present:
                continue
            # A partition with no new rows is replaced by an empty one through
            # the writer's own overwrite, so stale rows do not survive a rerun.
            sub = "/".join(f"{c}={part[c]}" for c in partition_cols)
            empty.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{sub}")


def append_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Append rows to partitions (not rerun-safe on its own; prefer union plus overwrite)."""
    df.write.mode("append").partitionBy(*partition_cols).format(fmt).save(path)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str], partition_cols: Sequence[str] = (),
                    fmt: str = "parquet") -> int:
    """Append only rows whose key is not yet stored; returns the number appended.

    Rerunning with the same input appends nothing, so the stored table only
    ever gains new keys and existing rows never change.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.format(fmt).load(path).select(*keys)
        new = df.join(stored, list(keys), "left_anti")
    else:
        new = df
    staged_path = scratch_path(spark, "append-stage")
    new.write.format(fmt).save(staged_path)
    staged = spark.read.format(fmt).load(staged_path)
    n = staged.count()
    if n:
        w = staged.write.mode("append").format(fmt)
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        w.save(path)
    return n


def no_nulls_for_serving(df: DataFrame) -> DataFrame:
    """Serving copy of a frame: NULL numbers become 0 and NULL strings ''.

    Nested values (arrays, maps, structs) are serialised to JSON text.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.coalesce(F.to_json(c), F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def replace_day(df: DataFrame, path: str, day_col: str, day, fmt: str = "parquet") -> None:
    """Serving table update: delete one day's rows, then insert the new ones.

    The table is stored partitioned by ``day_col`` so the delete is a partition
    replacement; exporting a day twice leaves exactly one copy and other days
    are untouched.
    """
    rows = no_nulls_for_serving(df.where(F.col(day_col) == F.lit(day)))
    overwrite_partitions(rows, path, [day_col], fmt=fmt, expected=[{day_col: day}])


def upsert_by_key(target: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that replaces whole rows: updated keys take the update, other keys stay."""
    if target is None:
        return updates
    tagged_t = target.withColumn("_upd", F.lit(0))
    tagged_u = updates.withColumn("_upd", F.lit(1))
    return latest_per_key(tagged_t.unionByName(tagged_u), keys, [F.col("_upd")]).drop("_upd")


def write_single_csv(df: DataFrame, path: str, order: Sequence | None = None) -> str:
    """Write one CSV file with a header; returns the file's path.

    Text fields are quoted when they hold a comma, quote or line break, and
    dates print as yyyy-MM-dd.  The rows are range-sorted in parallel and then
    written by one task, which only streams them to the file.
    """
    out = df.orderBy(*order) if order else df
    (out.coalesce(1).write.mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("quoteAll", False)
     .option("escape", '"').csv(path))
    parts = df.sparkSession.read.text(path).inputFiles()
    return local_path(parts[0]) if parts else path


def export_csv(df: DataFrame, path: str) -> None:
    """Detail extract as CSV part files with a header."""
    df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def kv_export(df: DataFrame, key_col: str, writer: Callable[[list[tuple[str, dict]]], None],
              batch_size: int = 500) -> None:
    """Send each row to a key-value store under ``key_col``.

    ``writer`` receives batches of ``(key, row_dict)`` on the executors, one
    call per batch, so the driver never holds the rows.
    """
    cols = [c for c in df.columns]

    def send(rows):
        batch = []
        for r in rows:
            d = r.asDict(recursive=True)
            batch.append((d[key_col], {k: d[k] for k in cols}))
            if len(batch) >= batch_size:
                writer(batch)
                batch = []
        if batch:
            writer(batch)

    df.foreachPartition(send)


def compact_table(spark: SparkSession, src: str, dest: str, partition_cols: Sequence[str],
                  target_bytes: int, fmt: str = "parquet",
                  schema: T.StructType | str | None = None) -> DataFrame:
    """A partitioned table with its small files merged into files of about ``target_bytes``.

    The plan comes from file sizes alone: files of at least half the target stay where they are, and
    so does a small file without another one in its partition.  Only the others are read, and each
    is dealt as a whole to one of the merged files.  Rows are unchanged.  ``schema`` fixes the types of
    partition columns, which are otherwise read from folder names.  Returns the table as it is
    now: the files left in ``src`` and the merged ones in ``dest``.
    """
    reader = lambda root: (spark.read.schema(schema) if schema else spark.read).format(fmt).option("basePath", root)
    table = reader(src).load(src)
    file = F.col("_metadata.file_path").alias("file")
    # as many rows as there are files, which Spark lists on the driver as well
    files = table.select(file, F.col("_metadata.file_size").alias("bytes"), *partition_cols).distinct().orderBy(*partition_cols, "file").collect()
    groups: dict[tuple, list[list]] = {}
    for f in files:
        if 2 * f["bytes"] < target_bytes:
            own = groups.setdefault(tuple(f[c] for c in partition_cols), [])
            if not own or own[-1][0] + f["bytes"] > target_bytes:
                own.append([0])
            own[-1][0] += f["bytes"]
            own[-1].append(f["file"])
    merged = [g[1:] for own in groups.values() for g in own if len(g) > 2]
    if not merged:
        return table
    plan = spark.createDataFrame([(f, k) for k, g in enumerate(merged) for f in g], "file string, _group int")
    small = reader(src).load([f for g in merged for f in g]).select("*", file).join(plan, "file")
    (small.repartitionByRange(len(merged), "_group").select(*table.columns)
     .write.mode("overwrite").format(fmt).partitionBy(*partition_cols).save(dest))
    result = reader(dest).schema(table.schema).load(dest)
    gone = {f for g in merged for f in g}
    left = [f["file"] for f in files if f["file"] not in gone]
    return result.unionByName(reader(src).schema(table.schema).load(left)) if left else result
