"""Training matrices of token ids, packed best-fit-decreasing, with segment ends and positions for attention masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.tables import corpus_table
from tessera.llm.tokens import Encoder, pieces, tokenizer_definition

#: Ids that one task gathers before it packs them (16 MB); larger pools waste fewer places.
POOLED_IDS = 4 << 20


class OpenBins:
    """Open bins by free capacity, under a segment tree that says which capacities exist."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def put(self, free: int, number: int) -> None:
        self.bins.setdefault(free, []).append(number)
        node = free + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """The fullest bin with at least ``need`` places free, as (free places, number)."""
        node = need + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        free = node - self.leaves
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return free, number


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: items in falling order of size, each into the fullest bin that still has room."""
    free, bins = OpenBins(capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[item])
        if found is None:
            found = capacity, len(bins)
            bins.append([])
        bins[found[1]].append(item)
        if found[0] > sizes[item]:
            free.put(found[0] - sizes[item], found[1])
    return bins


def packed_rows(docs: DataFrame, definition: str, length: int = 4096, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """Rows of token matrices: every document's ids, whole or in pieces of ``length``, packed with others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each row has
    matrix and row (its place in the output), ids (``length`` little-endian unsigned
    32-bit ids, ``pad_id`` behind the last segment), segment_ends (cumulative segment
    lengths, from 0), positions (as ids; they restart at 0 with every segment and in the
    padding), and doc_ids and pieces (what each segment is).  A null or empty text is one
    segment that holds ``end_id`` alone; repeated rows are packed again; without rows the
    result is empty.  A task packs pools of bounded size, so its memory does not grow.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, pool, size, matrix = Encoder(definition), TaskContext.get().partitionId(), [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for k, ids in enumerate(pieces(encode(text.as_py()), length, end_id)):
                    pool.append((doc_id, k, ids))
                    size += len(ids) // 4
                    if size >= POOLED_IDS:
                        yield rows(pool, task << 32 | matrix)
                        pool, size, matrix = [], 0, matrix + 1
        if pool:
            yield rows(pool, task << 32 | matrix)

    def rows(pool: list[tuple], matrix: int) -> pa.RecordBatch:
        out = []
        for row, items in enumerate(best_fit_decreasing([len(ids) // 4 for _, _, ids in pool], length)):
            ends = np.cumsum([0] + [len(pool[i][2]) // 4 for i in items])
            marks = np.append(ends, length)
            positions = np.arange(length, dtype=np.uint32) - np.repeat(marks[:-1], np.diff(marks)).astype(np.uint32)
            ids = b"".join(pool[i][2] for i in items) + np.full(length - ends[-1], pad_id, np.uint32).tobytes()
            out.append((matrix, row, ids, ends.tolist(), positions.tobytes(), [pool[i][0].as_py() for i in items], [pool[i][1] for i in items]))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    key = docs.schema["doc_id"].dataType
    schema = pa.schema([("matrix", pa.int64()), ("row", pa.int32()), ("ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())),
                        ("positions", pa.binary()), ("doc_ids", pa.list_(to_arrow_type(key))), ("pieces", pa.list_(pa.int32()))])
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"matrix long, row int, ids binary, segment_ends array<int>, positions binary, doc_ids array<{key.simpleString()}>, pieces array<int>")


def write_matrices(rows: DataFrame, path: str, length: int = 4096) -> None:
    """Write ``packed_rows`` as plain binary files below ``path``, which a training job can map into memory.

    Each row takes 3 x ``length`` little-endian unsigned 32-bit numbers: its ids, its
    positions, and the cumulative lengths of its segments, filled up with ``length``.  So
    ``numpy.memmap(file, "<u4").reshape(-1, 3, length)`` is the content of one file.  Without
    rows there is at most an empty file.  Ids have to be below 2^24: then every row ends in
    a zero byte, which Spark's own text writer can put there as the end of a line.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, positions, ends = (batch.column(k).to_pylist() for k in range(3))
            out = []
            for i, p, e in zip(ids, positions, ends):
                lengths = np.full(length, length, np.uint32)
                lengths[:len(e) - 1] = e[1:]
                out.append((i + p + lengths.tobytes())[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    packed = rows.select("ids", "positions", "segment_ends").mapInArrow(records, "record binary")
    packed.select(packed["record"].cast("string")).write.text(path, lineSep="\0")


def packed_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of token matrices of 4096 ids, ready to be written for a training job."""
    return packed_rows(corpus_table(spark, folder, "documents"), tokenizer_definition())
