"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over two trees, one of the parts at hand and one
of the entries.  Distance bounds between nodes exclude most combinations.  A node of
parts with one entry left is assigned as a whole, by its stored sums, and what stays
uncertain is decided in whole numbers, so the result does not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table, stored
from tessera.llm.vectors import matrix, whole_numbers

#: Parts in a leaf, and leaves that are decided together.
LEAF, TOGETHER = 8, 32


@dataclass
class Level:
    """Nodes of one level of a tree: where each begins in the tree's order, and its size, sum, centre and radius."""

    starts: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


class Tree:
    """Points in halves of halves, each parted along its widest dimension; node i has the children 2i and 2i + 1."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.order, self.levels = np.arange(n), []
        edges = np.array([0, n])
        while True:
            starts, sizes, at = edges[:-1], np.diff(edges), points[self.order]
            node = np.repeat(np.arange(len(starts)), sizes)
            sums = np.add.reduceat(at, starts)
            centres = sums / sizes[:, None]
            radii = np.sqrt(np.maximum.reduceat(((at - centres[node]) ** 2).sum(1), starts))
            self.levels.append(Level(starts, sizes, sums, centres, radii))
            if sizes.min() < 2 * leaf:
                return
            widest = (np.maximum.reduceat(at, starts) - np.minimum.reduceat(at, starts)).argmax(1)
            self.order = self.order[np.lexsort((at[np.arange(n), widest[node]], node))]
            edges = np.append(np.stack([starts, starts + sizes // 2], 1).ravel(), n)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers."""
    if points.shape[1] * float(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))) ** 2 < 2**50:
        a, b = points.astype(float), entries.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], 1)


def nearest_entries(points: np.ndarray, entries: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point its nearest entry, ties to the lower number; and for each entry the sum and number of its points."""
    own = Tree(points, LEAF)
    codes = np.full(len(points), -1)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    slack = 1e-6 * (1 + max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) * points.shape[1])
    nodes, may = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for depth in range(max(len(own.levels), len(tree.levels))):
        if 0 < depth < len(own.levels):
            nodes, may = np.stack([2 * nodes, 2 * nodes + 1], 1).ravel(), may.repeat(2, 0)
        if 0 < depth < len(tree.levels):
            may = may.repeat(2, 1)
        mine, theirs = own.levels[min(depth, len(own.levels) - 1)], tree.levels[min(depth, len(tree.levels) - 1)]
        a, b = mine.centres[nodes], theirs.centres
        apart = np.sqrt(np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0))
        spread = mine.radii[nodes][:, None] + theirs.radii
        nearest = np.where(may, apart + spread, np.inf).min(1)
        may &= apart - spread <= nearest[:, None] + slack
        whole = may @ theirs.sizes == 1
        for node, k in zip(nodes[whole], may[whole].argmax(1)):
            entry = tree.order[theirs.starts[k]]
            codes[own.order[mine.starts[node]:mine.starts[node] + mine.sizes[node]]] = entry
            sums[entry] += mine.sums[node]
            counts[entry] += mine.sizes[node]
        nodes, may = nodes[~whole], may[~whole]
    leaves, bottom = own.levels[-1], tree.levels[-1]
    column = np.repeat(np.arange(len(bottom.starts)), bottom.sizes)
    for at in range(0, len(nodes), TOGETHER):
        part = nodes[at:at + TOGETHER]
        rows = own.order[np.concatenate([np.arange(s, s + n) for s, n in zip(leaves.starts[part], leaves.sizes[part])])]
        left = np.sort(tree.order[may[at:at + TOGETHER].any(0)[column]])
        codes[rows] = left[squared_distances(points[rows], entries[left]).argmin(1)]
        np.add.at(sums, codes[rows], points[rows])
        np.add.at(counts, codes[rows], 1)
    return codes, sums, counts


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with code and error in place of ``vector``, and the codebook of each part.

    ``vectors`` has ``vec_id`` and ``vector``, a list of whole numbers, and may have more columns.
    A codebook starts as that part of the ``entries`` smallest vec_ids (of fewer, if there
    are no more; an id that repeats gives its smallest vector).  ``code`` has two hexadecimal
    digits for each part, ``error`` is the squared distance to the entries, summed over the parts.
    Vectors are filled up with zeros to one length that all parts divide.  Rows without a
    vector are left out; repeated rows each count, and so do rows without an id, except for the start.
    Columns code and error of the input are replaced.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits, so a codebook has 256 entries at most")
    kept = stored(vectors.drop("code", "error").where("vector IS NOT NULL"), "vectors")
    width = -(-max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    ids = [r[0] for r in kept.select("vec_id").where("vec_id IS NOT NULL").distinct().orderBy("vec_id").limit(entries).collect()]
    first = kept.where(F.col("vec_id") <= ids[-1]).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect() if ids else []
    start = matrix(pa.array([r["vector"] for r in first], pa.list_(pa.int64())), parts * width)
    books = [start[:, p * width:(p + 1) * width] for p in range(parts)]
    for _ in range(rounds if ids else 0):
        books = _moved(kept, books)
    return _coded(kept, books), books


def _moved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the mean of the parts nearest to it, rounded down; entries without parts stay."""
    shape = (len(books), len(books[0]), books[0].shape[1] + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, trees, width = np.zeros(shape, np.int64), [Tree(b, 1) for b in books], shape[2] - 1
        for batch in batches:
            x = matrix(batch.column(0), len(books) * width)
            for p, book in enumerate(books if len(x) else []):
                _, moved, counts = nearest_entries(x[:, p * width:(p + 1) * width], book, trees[p])
                total[p, :, :-1] += moved
                total[p, :, -1] += counts
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    total = np.zeros(shape, np.int64)
    for r in vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total.ravel()[r["place"]] = r["total"]
    counts = total[:, :, -1:]
    return list(np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), np.stack(books)))


def _coded(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, width = [Tree(b, 1) if len(b) else None for b in books], books[0].shape[1]
        for batch in batches:
            x = matrix(batch.column("vector"), len(books) * width)
            codes, error = np.zeros((len(x), len(books)), np.uint8), np.zeros(len(x), np.int64)
            for p, book in enumerate(books if len(x) and len(books[0]) else []):
                part = x[:, p * width:(p + 1) * width]
                nearest = nearest_entries(part, book, trees[p])[0]
                codes[:, p] = nearest
                error += ((part - book[nearest]) ** 2).sum(1)
            columns = {name: c for name, c in zip(batch.schema.names, batch.columns) if name != "vector"}
            columns |= {"code": pa.array([row.tobytes().hex() for row in codes], pa.string()), "error": pa.array(error)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = vectors.drop("vector").selectExpr("*", "'' AS code", "0L AS error").schema
    return vectors.mapInArrow(code, schema)


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as four-byte codes, with the error of each and of all that share its label."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", "label", whole_numbers(F.col("embedding"), 1024).alias("vector"))
    coded, books = compress_vectors(vectors)
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers.encode()), 256).alias("codebooks_sha256"))
