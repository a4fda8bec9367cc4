"""Ranking documents for many queries at once, with sums that queries share computed once.

Queries are sets of terms, and a document's score is a sum over them.  Terms that stand together
in several queries become a node of a graph, built up pair by pair.  For each block of
documents the nodes are summed once, and every query adds up the few nodes that it is made of.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.decontamination import words
from tessera.llm.tables import corpus_table, row_blocks, stored

#: Sums held at once while a block of documents is ranked.
SUMS = 1 << 21
#: With so many of the next terms each term of a query is tried as a pair, in order of frequency.
TRIED = 32


class SharedSums:
    """Queries as sums of nodes; a node is a term, or the sum of two other nodes that several queries share."""

    def __init__(self, queries: list[set[int]], terms: int):
        self.size, left = terms, [set(q) for q in queries]
        holders = defaultdict(set)
        for q, nodes in enumerate(left):
            for node in nodes:
                holders[node].add(q)
        common = Counter()
        for nodes in left:
            shared = sorted((n for n in nodes if len(holders[n]) > 1), key=lambda n: (-len(holders[n]), n))
            common.update((a, b) for i, a in enumerate(shared) for b in shared[i + 1:i + 1 + TRIED])
        waiting = [(-n, pair) for pair, n in common.items() if n > 1]
        heapify(waiting)
        depth, steps = Counter(), defaultdict(list)
        while waiting:
            n, (a, b) = heappop(waiting)
            both = holders[a] & holders[b]
            if len(both) < -n:  # other nodes have taken up a part
                if len(both) > 1:
                    heappush(waiting, (-len(both), (a, b)))
                continue
            node, self.size = self.size, self.size + 1
            depth[node] = 1 + max(depth[a], depth[b])
            steps[depth[node]].append((node, a, b))
            beside = Counter(c for q in both for c in left[q] - {a, b})
            for q in both:
                left[q] = left[q] - {a, b} | {node}
            holders[a], holders[b], holders[node] = holders[a] - both, holders[b] - both, both
            for c, m in beside.items():
                if m > 1:
                    heappush(waiting, (-m, (c, node)))
        self.steps = [np.array(steps[d]).T for d in sorted(steps)]
        self.nodes = np.array([n for nodes in left for n in sorted(nodes)], np.int64)
        self.starts = np.cumsum([0] + [len(nodes) for nodes in left[:-1]])

    def totals(self, terms: np.ndarray) -> np.ndarray:
        """One row per query from one row per term."""
        sums = np.zeros((self.size, terms.shape[1]), np.int64)
        sums[:len(terms)] = terms
        for node, a, b in self.steps:
            sums[node] = sums[a] + sums[b]
        return np.add.reduceat(sums[self.nodes], self.starts)


class Best:
    """The highest scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.least[:, None])
        self.found.append((query, scores[query, column], ids[column]))
        if sum(len(f[0]) for f in self.found) > SUMS:
            self.rows()

    def rows(self) -> tuple[np.ndarray, ...]:
        query, score, ids = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((np.unique(ids, return_inverse=True)[1], -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.top - 1
        self.least[query[last]] = score[last]
        self.found = [(query[place < self.top], score[place < self.top], ids[place < self.top])]
        return self.found[0]


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): the number of terms of each text, and how often those of the vocabulary occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch.column(1):
                all_ = words(text.as_py())
                found = Counter(map(vocabulary.get, all_))
                found.pop(None, None)
                n.append(len(all_))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, counts array<long>")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.  Terms are runs of ASCII letters
    and digits and of all other characters beyond ASCII, with A-Z in lower case.  A rare term
    weighs more, and so does one that is frequent in a short document:

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        score = sum of weight * (10^9 * tf div (1000 * tf + 20 * (50 + 50 * n * N div L)))

    over the terms of the query, once each; N counts the documents with terms and L their terms,
    n are the document's terms, df the documents with the term and tf its occurrences.  Documents
    that score 0 are not listed, and ties go to the smaller doc_id.  Null texts have no terms,
    rows without a doc_id are left out, repeated rows are documents of their own, and rows that
    repeat an item_id are one query.  Any number of queries can be asked; they are worked off in blocks.
    """
    spark, docs = docs.sparkSession, docs.where("doc_id IS NOT NULL")
    items = queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    parts = [_ranked(docs, block, top, queries.schema["item_id"].dataType.simpleString()) for block in row_blocks(items, 1 << 18)]
    kinds = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], kinds)


def _ranked(docs: DataFrame, items: list, top: int, item_type: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [(r["item_id"], {vocabulary.setdefault(w, len(vocabulary)) for w in words(r["text"])}) for r in items]
    asked = [(item, terms) for item, terms in asked if terms]
    if not asked:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    counted = stored(_term_counts(docs, vocabulary), "term-counts")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    shared = SharedSums([terms for _, terms in asked], len(vocabulary))
    step = max(1, SUMS // shared.size)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = Best(len(asked), top), None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                n, terms, counts = part.column("n").to_numpy(), part.column("terms"), part.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                term, norm = terms.flatten().to_numpy(), 50 + 50 * n * documents // max(1, length)
                parts = np.zeros((len(vocabulary), len(part)), np.int64)
                parts[term, doc] = weights[term] * (10**9 * counts // (1000 * counts + 20 * norm[doc]))
                best.add(shared.totals(parts), part.column("doc_id").to_numpy(zero_copy_only=False))
        if kind is not None:
            query, score, ids = best.rows()
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score), pa.array(ids, kind)], names=["query", "score", "doc_id"])

    found = counted.where("size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(rank, f"query int, score long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(asked)], f"query int, item_id {item_type}")
    return found.withColumn("rank", place).where(F.col("rank") <= top).join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
