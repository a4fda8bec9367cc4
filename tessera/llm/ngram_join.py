"""Exact Jaccard join of documents on word shingles with prefixes of single shingles and shingle combinations.

Two sets whose likeness reaches the threshold differ in few shingles.  If all sets
are read in one order, rare shingles first, a short prefix of each therefore holds
a shared one.  Where even the prefix consists of frequent shingles, as in texts
made of common passages, it is extended and pairs of neighbouring shingles are
indexed instead, which far fewer documents share.

Documents that share a key are not all paired with each other.  Each is compared with
one document under the key, and only documents that are in different groups
afterwards are compared further, if a small sketch of their sets allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.tables import corpus_table, free_shuffles, stored, tidy

#: Shingles in more documents than this are indexed in pairs.
FREQUENT = 64
#: Lists of ids up to this length are sent to every executor.
MOST_SENT_IDS = 4_000_000


class _Hashes(dict):
    """64-bit hashes by word, forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted 64-bit hashes; a shorter text is one run, an empty one none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.array(list(map(hashes.__getitem__, words)), np.uint64)
    runs = max(1, len(ids) - size + 1)
    out = np.full(runs, min(size, len(ids)), np.uint64)
    for k in range(min(size, len(ids))):
        out = (out ^ ids[k:k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def most_missing(n: int, percent: int) -> int:
    """How many of ``n`` shingles a linked document can lack."""
    return n - (percent * n + 99) // 100


def margin(n: int, percent: int) -> int:
    """How many shared shingles the head of a set of ``n`` is sure to hold."""
    return most_missing(n, percent) // 3 + 1


def keys_of(counts: np.ndarray, shared: np.ndarray, n: int, percent: int, frequent: int = FREQUENT) -> np.ndarray:
    """Index keys of a set of ``n`` shingles, from the hashes and document counts of those that other documents have too.

    Shingles that no other document has come first in the order and fill the prefix
    without a key.  If the prefix ends among rare shingles, it alone gives keys.  If not,
    all rare shingles do, and so do neighbouring pairs of frequent ones, over a stretch
    so long that differences cannot part them all.
    """
    left = most_missing(n, percent) - (n - len(shared)) + 1
    if left <= 0:
        return shared[:0]
    order = np.lexsort((shared, counts))
    rare = int((counts <= frequent).sum())
    if rare >= left:
        return shared[order[:left]]
    differences = (100 - percent) * n // percent - (n - len(shared)) - rare
    often = shared[order[rare:rare + max(2, 2 * differences + 2)]]
    return np.concatenate([shared[order[:rare]], often[:-1] * 31 ^ often[1:] * 0x1000193 + 7])


def parities(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, each the parity of the shingles that fall on it; two sets differ in as many shingles as bits at least."""
    odd = np.bincount((shingles % 1024).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, size: int, schema: str, row) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            rows = [row(shingle_set(t.as_py(), size, hashes)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(zip(*rows), types))], names=names)

    kinds = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}
    names, types = ["doc_id"], []
    for field in schema.split(", "):
        name, kind = field.split(" ")
        names.append(name)
        types.append(kinds[kind])
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary")).mapInArrow(tidy(scan), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose sets reach the threshold."""
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_shingles"))

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(a: np.ndarray, b: np.ndarray) -> bool:
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)
        return pd.Series([one(a, b) for a, b in zip(x, y)], dtype=bool)

    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike("a_shingles", "b_shingles")).select("a", "b")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document; linked documents share the smallest doc_id.

    Two documents are linked when ``100 * common >= percent * union`` holds for their sets
    of ``size``-word shingles; words are lower-cased in A-Z and parted by ASCII white
    space.  ``docs`` needs ``doc_id`` and ``text``.  A text of fewer words is one shingle;
    null and empty texts have none and are linked with nothing.  Rows that repeat a doc_id
    give one row each and count as one document; rows without a doc_id are left out.
    ``percent`` has to be over 50.  Shingles in more than ``frequent`` documents are indexed in
    pairs; the limit changes the time, not the result.
    """
    spark = docs.sparkSession

    def head(s: np.ndarray) -> tuple:
        n = len(s)
        mark = s.tobytes()
        return n, *(xxh3_64_intdigest(mark, seed) - (1 << 63) for seed in (1, 2)), s[:most_missing(n, percent) + margin(n, percent)].view(np.int64)

    heads = stored(_sets(docs, size, "n int, mark1 long, mark2 long, head array<long>", head), "shingle-heads")

    # documents with equal sets are one class, named by its smallest document
    classes = stored(heads.where("n > 0").groupBy("mark1", "mark2").agg(F.min("doc_id").alias("class")), "classes")

    # most documents share too little with any other for a link: their heads show it
    exploded = heads.select("doc_id", F.explode("head").alias("shingle"))
    shared = stored(exploded.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    common = exploded.join(shared, "shingle").groupBy("doc_id").agg(F.countDistinct("shingle").alias("common"))
    smallest = F.floor((percent * F.col("n") + 99) / 100)
    needed = F.floor((smallest - F.floor((percent * smallest + 99) / 100)) / 3) + 1
    open_ = stored(common.join(heads.select("doc_id", "n"), "doc_id").where(F.col("common") >= needed)
                   .join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").select("doc_id").distinct(), "open-documents")
    free_shuffles(spark)

    # up to this size the list of ids goes to the texts, beyond it the texts are shuffled
    few = F.broadcast(open_) if open_.count() <= MOST_SENT_IDS else open_
    texts = docs.select("doc_id", "text").join(few, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stored(_sets(texts, size, "n int, shingles array<long>, parities array<long>", lambda s: (len(s), s.view(np.int64), parities(s))), "shingle-sets")
    exploded = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    frequencies = stored(exploded.groupBy("shingle").count().where("count > 1"), "shingle-frequencies")
    free_shuffles(spark)

    @F.pandas_udf("array<long>")
    def keys(n: pd.Series, counts: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([keys_of(c, s, k, percent, frequent) for k, c, s in zip(n, counts, shared)])

    ranked = exploded.join(frequencies, "shingle").groupBy("doc_id", "n").agg(F.collect_list(F.struct("count", "shingle")).alias("common"), F.sum("count").alias("weight"))
    index = ranked.select("doc_id", "n", "weight", F.explode(keys("n", "common.count", "common.shingle")).alias("key")).distinct()
    links = _links(stored(index, "index"), sets, percent)
    free_shuffles(spark)

    found = connected_components(links)
    merged = classes.join(found.withColumnRenamed("node", "class"), "class", "left").select("mark1", "mark2", F.coalesce("component", "class").alias("component_id"))
    return (heads.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "mark1", "mark2").join(merged, ["mark1", "mark2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _links(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all documents which chains of links join, from the documents under each key.

    First every document is compared with one pivot of each of its keys: the one with the
    most frequent shingles, which near copies have in common.  What is linked with one
    pivot is a group.  Under keys that then still hold several groups, documents of
    different groups are compared if their sizes and parities allow a link.
    """
    index = index.withColumn("hub", F.struct("weight", "doc_id"))

    def mixed(rows: DataFrame) -> DataFrame:
        keys = rows.groupBy("key").agg(F.max(F.struct("weight", "doc_id", "n")).alias("pivot"), F.min("hub").alias("low"), F.max("hub").alias("high"))
        return stored(rows.join(stored(keys.where("low < high").select("key", "pivot"), "mixed-keys"), "key"), "mixed")

    met = mixed(index)
    pairs = (met.where("doc_id <> pivot.doc_id").where(f"100 * least(n, pivot.n) >= {percent} * greatest(n, pivot.n)")
             .select(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b")).distinct())
    tried = stored(pairs, "pivot-pairs")
    links = stored(_compared(tried, sets, percent), "pivot-links")

    # a document belongs to the heaviest one that it is linked with, or to itself
    hubs = index.select("doc_id", "hub").distinct()
    joined = links.union(links.select("b", "a")).join(hubs.withColumnRenamed("doc_id", "b"), "b").groupBy("a").agg(F.max("hub").alias("joined"))
    rest = met.drop("pivot").join(joined.withColumnRenamed("a", "doc_id"), "doc_id", "left").withColumn("hub", F.greatest("hub", "joined")).drop("joined")
    rest = stored(mixed(rest).drop("pivot").join(sets.select("doc_id", "parities"), "doc_id"), "rest")
    x, y = rest.alias("x"), rest.alias("y")
    unlike = sum((F.bit_count(F.get("x.parities", k).bitwiseXOR(F.get("y.parities", k))) for k in range(16)), F.lit(0))
    near = F.expr(f"x.doc_id < y.doc_id AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND x.hub <> y.hub")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & near & ((100 + percent) * unlike <= (100 - percent) * (F.col("x.n") + F.col("y.n"))))
    pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    return links.union(stored(_compared(stored(pairs, "pairs"), sets, percent), "links"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of four-word shingles and its group at a likeness of 0.85."""
    return similar_documents(corpus_table(spark, folder, "documents"), size=4, percent=85)
