"""Exact nearest vectors by inner product: a k-nearest-neighbour join over Voronoi cells.

Queries and data are grouped by their nearest pivot.  A short summary of each group,
its radius and the data closest to its pivot, bounds the scores that a group of queries
is sure to reach.  Data go only to the groups in which they could still be among the best,
and each group is solved by itself, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import corpus_table, stored
from tessera.llm.vectors import matrix, whole_numbers

#: Scores held at once while a block is solved.
SCORES = 1 << 21


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (id, vector) with the number of the nearest pivot and the distance to it."""
    far, width = (pivots * pivots).sum(1), pivots.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(float)
            cell = (far - 2 * x @ pivots.T).argmin(1)
            distance = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=["id", "vector", "cell", "distance"])

    return vectors.mapInArrow(nearest, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<long>, cell int, distance double")


def _least_distances(pivots: np.ndarray, radius: np.ndarray, closest: list[tuple], k: int) -> np.ndarray:
    """How far from its pivot (column) a vector has to lie to matter for each cell of queries (row).

    With pivots p and r, a query at most ``u`` from p and a vector ``d`` from r, their score
    differs from p*r by ``u*|r| + d*(|p| + u)`` at most.  ``closest`` has (cell, id, distance) of
    the k + 1 vectors next to each pivot: one of them may be the query itself.
    """
    size, products = np.sqrt((pivots * pivots).sum(1)), pivots @ pivots.T
    out = np.full(products.shape, np.inf)
    for p in np.flatnonzero(radius >= 0):
        reach = size[p] + radius[p]
        sure: dict = {}
        for cell, id_, distance in closest:
            least = products[p, cell] - radius[p] * size[cell] - distance * reach
            sure[id_] = max(least, sure.get(id_, least))
        limit = sorted(sure.values())[-k - 1] if len(sure) > k else -np.inf
        limit -= 1e-6 * (1 + abs(limit))
        out[p] = (limit - products[p] - radius[p] * size) / max(reach, 1e-9)
    return out


def best_of_block(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    """(query_id, id, score) of the k best for each query, ties to the smaller id; an id counts once, with its best vector."""
    ids, place = np.unique(data["id"].to_numpy(), return_inverse=True)
    order = np.argsort(place, kind="stable")
    vectors, firsts = matrix(data["vector"], width)[order], np.searchsorted(place[order], np.arange(len(ids)))
    owners, asked = queries["id"].to_numpy(), matrix(queries["vector"], width)
    kind = np.int64
    if width * float(np.abs(vectors).max(initial=0)) * float(np.abs(asked).max(initial=0)) < 2**53:
        kind = np.float64  # still exact, and far faster to multiply
    vectors, asked = vectors.astype(kind), asked.astype(kind)
    out, lowest = [], np.iinfo(np.int64).min
    step = max(1, SCORES // max(1, len(vectors)))
    for at in range(0, len(asked) if len(ids) else 0, step):
        scores = asked[at:at + step] @ vectors.T
        if len(ids) < len(vectors):
            scores = np.maximum.reduceat(scores, firsts, axis=1)
        scores = scores.astype(np.int64)
        own = np.searchsorted(ids, owners[at:at + step]).clip(0, len(ids) - 1)
        same = np.flatnonzero(ids[own] == owners[at:at + step])
        scores[same, own[same]] = lowest
        edge = np.partition(scores, len(ids) - min(k, len(ids)), axis=1)[:, len(ids) - min(k, len(ids))]
        row, column = np.nonzero((scores >= edge[:, None]) & (scores > lowest))
        score = scores[row, column]
        order = np.lexsort((column, -score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((owners[at + row[best]], ids[column[best]], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [owners[:0], ids[:0], np.zeros(0, np.int64)]
    return pa.table([pa.array(columns[0], queries["id"].type), pa.array(columns[1], data["id"].type), pa.array(columns[2], pa.int64())], names=["query_id", "id", "score"])


def nearest_vectors(queries: DataFrame, data: DataFrame, k: int, pivots: int = 32, query_block: int = 16_384, data_block: int = 32_768) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` vectors of ``data`` with the largest inner products.

    Both tables have ``id`` and ``vector``, a list of whole numbers; ids are of one type.  A query is
    not compared with its own id.  Ties go to the smaller id, and a query with fewer than k others
    gets all of them.  An id that occurs more than once in ``data`` counts once, with its best vector;
    as a query, with its smallest.  Shorter vectors count as if zeros followed.  Rows without an
    id or a vector are left out.

    Where cells overlap in all directions, as with random vectors of many dimensions, bounds exclude
    little, and every block of ``query_block`` queries is compared with all data.
    """
    spark = data.sparkSession
    usable = lambda t: t.select("id", F.col("vector").cast("array<long>").alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    queries, data = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")), usable(data)
    width = max(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (queries, data)) or 1
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = np.zeros((max(1, len(sample)), width))
    for row, drawn in zip(centres, sample):
        row[:len(drawn["vector"])] = drawn["vector"]

    queries, data = stored(_in_cells(queries, centres), "queries-in-cells"), stored(_in_cells(data, centres), "vectors-in-cells")
    asked = {r["cell"]: r for r in queries.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    radius = np.array([asked[c]["radius"] if c in asked else -1.0 for c in range(len(centres))])
    next_to_pivot = Window.partitionBy("cell").orderBy("distance", "id")
    closest = (data.groupBy("cell", "id").agg(F.min("distance").alias("distance")).withColumn("place", F.row_number().over(next_to_pivot))
               .where(F.col("place") <= k + 1).select("cell", "id", "distance").collect())
    least = _least_distances(centres, radius, closest, k)
    rows = {r["cell"]: r["count"] for r in data.groupBy("cell").count().collect()}

    # small neighbouring cells of queries share a group, large ones are dealt out over several
    groups, filled = [], query_block
    for cell in sorted(asked, key=lambda c: centres[c] @ centres[0]):
        parts = -(-asked[cell]["n"] // query_block)
        if parts > 1 or filled + asked[cell]["n"] > query_block:
            groups.append(([], parts))
            filled = 0
        groups[-1][0].append(cell)
        filled = query_block if parts > 1 else filled + asked[cell]["n"]
    homes, routes, first = [], [], 0
    for cells, parts in groups:
        limits = least[cells].min(0)
        shards = max(1, -(-sum(n for c, n in rows.items() if np.isfinite(limits[c])) // data_block))
        homes += [(int(c), first, parts, shards) for c in cells]
        routes += [(int(c), first + part, shards, float(limits[c])) for c in rows for part in range(parts)]
        first += parts

    # both lists have a few rows per pair of cells or block, whatever the size of the tables
    homes = spark.createDataFrame(homes, "cell int, first int, parts int, shards int")
    routes = spark.createDataFrame(routes, "cell int, block int, shards int, least double")
    dealt = lambda by: F.pmod(F.xxhash64("id", F.lit(7)), by).cast("int")
    left = (queries.join(F.broadcast(homes), "cell").select("id", "vector", (F.col("first") + dealt(F.col("parts"))).alias("block"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")))
    right = data.join(F.broadcast(routes), "cell").where("distance >= least").select("id", "vector", "block", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int").alias("shard"))
    kind = data.schema["id"].dataType.simpleString()
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(lambda q, d: best_of_block(q, d, k, width), f"query_id {kind}, id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product in steps of 1/256."""
    vectors = corpus_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), 256).alias("vector"))
    return nearest_vectors(vectors.where("id % 50 = 0"), vectors, 5).withColumnRenamed("id", "vec_id")
