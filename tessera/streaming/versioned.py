"""Idempotent micro-batch storage for ``foreachBatch`` jobs.

A job keeps three kinds of folders below its root:

* ``records/batch=<id>``: the distinct input records of each micro-batch.
  Replaying a batch after a restart overwrites only its own folder.
* ``out/v=<id>``: the parts of the result that batch ``id`` changed, such as
  days or shares of the keys.  They are never written over a folder being read,
  so a replayed batch produces the same version.
* ``parts/v=<id>``: where each part's newest rows lie after batch ``id``.  It is
  written last and completes the version.

A batch therefore reads and writes only the parts it touches, however large the result is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of complete ``<prefix>=<id>`` sub-folders, ascending."""
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            ok = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(ok):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _current_parts(spark: SparkSession, root: str, before: int | None = None) -> dict[str, int]:
    """For each part of the newest complete result (before batch ``before``) the version that holds it."""
    done = [v for v in committed_versions(spark, f"{root}/parts", "v") if before is None or v < before]
    if not done:
        return {}
    return {r["part"]: r["version"] for r in spark.read.schema("part string, version long").parquet(f"{root}/parts/v={done[-1]}").collect()}


def read_output(spark: SparkSession, root: str, schema: str, before: int | None = None, parts: list[str] | None = None) -> DataFrame:
    """The newest complete result (before batch ``before``), or only its ``parts``; empty if there is none."""
    places = [f"{root}/out/v={v}/_part={k}" for k, v in _current_parts(spark, root, before).items() if parts is None or k in parts]
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def write_output(df: DataFrame, root: str, batch_id: int, part: Column, touched: list[str]) -> None:
    """Replace the ``touched`` parts by the rows of ``df``, which ``part`` deals to them; the others stay.

    Parts are named by letters, digits and hyphens.  A touched part without rows is gone afterwards.
    """
    spark, out = df.sparkSession, f"{root}/out/v={batch_id}"
    rows = df.withColumn("_part", part.cast("string"))
    rows.repartition("_part").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_part").parquet(out)
    fs, folder, _ = _fs(spark, out)
    written = {name.split("=", 1)[1] for st in fs.listStatus(folder) if (name := st.getPath().getName()).startswith("_part=")}
    parts = {k: v for k, v in _current_parts(spark, root, batch_id).items() if k not in touched} | dict.fromkeys(written, batch_id)
    index = spark.createDataFrame(list(parts.items()), "part string, version long")
    index.coalesce(1).write.mode("overwrite").parquet(f"{root}/parts/v={batch_id}")


def write_records(df: DataFrame, root: str, batch_id: int, partition_col: str | None = None) -> None:
    """Store a batch's records, optionally partitioned (for example by day) for pruned reads."""
    # The whole batch folder is replaced (static mode), which also writes the completion marker.
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(f"{root}/records/batch={batch_id}")


def read_records(spark: SparkSession, root: str, schema: str, upto: int, partition_col: str | None = None,
                 values: list | None = None) -> DataFrame:
    """Stored records of batches up to ``upto``; with ``values`` only those partitions are listed and read."""
    folders = [f"{root}/records/batch={b}" for b in committed_versions(spark, f"{root}/records", "batch") if b <= upto]
    if not folders:
        return spark.createDataFrame([], schema)
    # one scan, however many batches there have been
    df = spark.read.schema(schema).option("basePath", f"{root}/records").parquet(*folders).drop("batch")
    return df.where(F.col(partition_col).isin(values)) if partition_col and values is not None else df


def replace_groups(prev: DataFrame, fresh: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """``prev`` without the ``touched`` groups, plus the ``fresh`` rows for them (NULL keys match NULL)."""
    t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = prev[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    kept = prev.join(t, cond, "left_anti")
    return kept.unionByName(fresh)
