"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later steps then start from files that survive a lost executor, and a step
    that is used twice is not computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with the columns ``used`` and one column ``rest`` for all others, so that names added later clash with none."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*(others or [F.lit(True).alias("none")])).alias("rest"))


def unpacked(df: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The columns that a table had before ``packed``, in their order, and those ``added`` since in place of any of that name."""
    apart = set(df.schema["rest"].dataType.names)
    return df.select(*(F.col("rest")[c].alias(c) if c in apart else F.col(c) for c in columns if c not in added), *added)


def tidy(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step``, a generator over batches, so that it gives back the memory of its batches at its end.

    Spark keeps a Python worker for later tasks, and Arrow would keep that memory with it,
    beside what those tasks need.
    """

    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run


def row_blocks(df: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """The rows of ``df`` on the driver, in blocks whose ``text`` columns hold so many bytes in all, or of one larger row."""
    block, size = [], 0
    for row in df.toLocalIterator():
        more = len((row["text"] or "").encode("utf-8", "replace"))
        if block and size + more > most_bytes:
            yield block
            block, size = [], 0
        block.append(row)
        size += more
    if block:
        yield block


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Spark deletes them once the driver's JVM has collected their handles, which
    an idle driver may put off for half an hour while the disks fill up.
    """
    spark.sparkContext._jvm.System.gc()
