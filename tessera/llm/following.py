"""Each document beside the next one in ascending order of doc_id, with one shuffle of the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Bounds that are compared one by one before and after the right stretch of them is known.
STRETCH = 64


def with_following(docs: DataFrame, ranges: int | None = None, added: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next``, a struct of the columns of the document that follows; the first one follows the last.

    Documents are dealt into ranges of doc_id, and each range is sorted by itself.  The last
    document of a range, and of the table, finds the first of the next one by its id.  Of rows
    that repeat a doc_id one stays, the one with the smallest ``text``; rows without a doc_id are
    left out.  A document that is alone follows itself.  Columns that are costly to compute are best
    passed as ``added``: they are then computed once for each document, before it is moved.
    """
    spark, added = docs.sparkSession, added or {}
    docs = docs.where("doc_id IS NOT NULL")
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*(F.lit(k / ranges) for k in range(1, ranges)))
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 20 * ranges)).first()[0] or [])) if ranges > 1 else []
    dealt = docs.withColumns(added | {"_range": _place(F.col("doc_id"), bounds)})

    order = Window.partitionBy("_range").orderBy("doc_id", "text")
    columns = [*docs.columns, *added]
    before, after = F.lag("doc_id").over(order), F.lead(F.struct(*columns)).over(order)
    pairs = dealt.withColumn("_before", before).where("_before IS NULL OR _before <> doc_id").withColumn("next", after).where("next IS NOT NULL").select(*columns, "next")

    # a few ids for each range, however many documents there are
    edges = stored(docs.select("doc_id").withColumn("range", _place(F.col("doc_id"), bounds)).groupBy("range").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "edges")
    whole = Window.orderBy("range")
    links = edges.select("last", F.coalesce(F.lead("first").over(whole), F.first("first").over(whole)).alias("first"))
    ends = links.select(F.explode(F.array("first", "last")).alias("doc_id")).distinct()
    texts = docs.join(F.broadcast(ends), "doc_id").withColumns(added).groupBy("doc_id").agg(F.min_by(F.struct(*columns), F.struct("text")).alias("row"))
    texts = stored(texts, "edge-documents")
    left = links.join(texts.select(F.col("doc_id").alias("last"), F.col("row").alias("own")), "last").join(texts.select(F.col("doc_id").alias("first"), F.col("row").alias("next")), "first")
    return pairs.union(left.select("own.*", "next"))


def _place(doc_id: Column, bounds: list) -> Column:
    """How many bounds lie below a doc_id or at it; of many bounds only every ``STRETCH``-th and those of one stretch are looked at."""
    if not bounds:
        return F.lit(0)
    below = lambda values: F.size(F.filter(values, lambda b: b <= doc_id))
    stretches = F.array(*(F.array(*map(F.lit, bounds[k:k + STRETCH])) for k in range(0, len(bounds), STRETCH)))
    heads = F.array(*map(F.lit, bounds[::STRETCH]))
    at = F.greatest(below(heads) - 1, F.lit(0))
    return at * STRETCH + below(F.get(stretches, at))
