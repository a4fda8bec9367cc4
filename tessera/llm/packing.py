"""Packing documents into as few fixed-length token sequences as possible by minimum bin slack.

A packing depends only on how many pieces there are of each length, and there
are at most ``length`` different lengths.  So the counts, a table of bounded
size, are planned on the driver, and every piece then finds its place from its
length and its number among the pieces of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table, stored, tidy
from tessera.llm.tokens import Encoder, pieces, tokenizer_definition

#: Bytes of token ids that a task gathers before it hands them on.
SENT_BYTES = 2 << 20


def fullest_bin(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths that fills a bin best, the largest length being one of them.

    Bit s of ``sums`` says that some combination adds up to s.  Lengths enter the
    sums in falling order, in groups of 1, 2, 4, ... copies, until the bin can be
    filled without slack; the path back through the sums names the combination.
    """
    largest = max(counts)
    room = capacity - largest
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length] - (length == largest), room // length), 1
        while left > 0:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= (sums << (length * group)) & mask
            left, group = left - group, 2 * group
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {largest: 1}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            chosen[length] = chosen.get(length, 0) + group
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    One row says that the pieces of ``length`` from number ``first`` on go, ``per_bin``
    at a time, to the sequences from ``sequence`` on, starting at ``offset``.  A
    combination is used for as many sequences as the counts allow, so the plan has
    about as many combinations as there are lengths, however many pieces there are.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest_bin(left, capacity)
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "per_bin", "sequence", "offset"]).sort_values(["length", "first"])


def token_pieces(docs: DataFrame, definition: str, length: int, end_id: int) -> DataFrame:
    """One row per piece of a document's ids, numbered within its task among the pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = Encoder(definition), np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            rows, size = [], 0
            for at in range(batch.num_rows):
                for k, ids in enumerate(pieces(encode(texts[at].as_py()), length, end_id)):
                    n = len(ids) // 4
                    rows.append((at, k, k * length, n, ids, int(seen[n])))
                    seen[n] += 1
                    size += len(ids)
                if size > SENT_BYTES:
                    yield out(keys, rows, task)
                    rows, size = [], 0
            if rows:
                yield out(keys, rows, task)

    def out(keys: pa.Array, rows: list[tuple], task: int) -> pa.RecordBatch:
        at, piece, start, n, ids, nth = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(n, pa.int64()),
             pa.array(ids, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tidy(cut), f"doc_id {kind}, piece int, start long, length long, ids binary, task int, nth long")


def pack_documents(docs: DataFrame, definition: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Each piece of each document with its token ids and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, piece, start, length, ids (little-endian unsigned 32-bit), sequence_id
    and offset.  Documents of more than ``length`` ids, ``end_id`` included, are cut;
    all others stay whole.  A null or empty text is one piece that holds ``end_id``
    alone; repeated rows and null doc_ids are packed like any others; without rows
    the result is empty.
    """
    cut = stored(token_pieces(docs, definition, length, end_id), "token-pieces")
    counts = stored(cut.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, length)
    entry = {c: plan[c].to_numpy(np.int64) for c in plan}
    known = entry["length"] << 44 | entry["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(known, size.to_numpy() << 44 | number.to_numpy(), "right") - 1
        nth, per_bin = number.to_numpy() - entry["first"][at], entry["per_bin"][at]
        return pd.DataFrame({"sequence_id": entry["sequence"][at] + nth // per_bin,
                             "offset": entry["offset"][at] + nth % per_bin * size.to_numpy()})

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    starts = stored(counts.select("task", "length", before.alias("before")), "piece-starts")
    return (cut.join(starts, ["task", "length"])
            .withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies, with a checksum of its ids."""
    packed = pack_documents(corpus_table(spark, folder, "documents"), tokenizer_definition())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
