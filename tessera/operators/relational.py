"""General relational operators: latest row per key, cubes, top-k, guarded broadcasts.

All of them are plain DataFrame compositions, so Catalyst keeps filter
pushdown, column pruning and partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = -10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, agg) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordered = df.select(*[F.col(f"`{c}`") for c in df.columns],
                        *[_col(o).alias(f"_ord{i}") for i, o in enumerate(order)])
    fields = [f"'_ord{i}', _ord{i}" for i in range(len(order))] + [f"'{c}', `{c}`" for c in payload]
    fn = "max" if agg is F.max else "min"
    picked = ordered.groupBy(*keys).agg(F.expr(f"{fn}(named_struct({', '.join(fields)}))").alias("_row"))
    return picked.selectExpr(*[f"`{k}`" for k in keys], *[f"_row.`{c}` AS `{c}`" for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row with the greatest ``order`` tuple for every key.

    Implemented as ``max(struct(order..., row...))`` in a grouped aggregate:
    map-side partial aggregation keeps one candidate per key and input split
    before the shuffle, so a key holding a large share of the rows costs one
    row per split, not all its rows.  Remaining ties are broken by the row
    values, which makes the choice deterministic.
    """
    return _pick_per_key(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row with the smallest ``order`` tuple for every key (see ``latest_per_key``)."""
    return _pick_per_key(df, keys, order, F.min)


def grouping_label(col: str, all_value=ALL) -> Column:
    """Dimension value of a grouping-sets row, with ``all_value`` on subtotal rows.

    Uses ``grouping()`` so a real NULL dimension stays NULL beside its subtotal.
    """
    return F.when(F.grouping(col) == 1, F.lit(all_value)).otherwise(F.col(col))


def grouping_sets_metrics(df: DataFrame, sets: Sequence[Sequence[str]], metrics: Sequence[Column],
                          all_value=ALL, label_cols: Sequence[str] | None = None) -> DataFrame:
    """Aggregate ``metrics`` over each grouping set and label the rolled-up columns."""
    dims: list[str] = []
    for s in sets:
        for c in s:
            if c not in dims:
                dims.append(c)
    label_cols = list(label_cols) if label_cols is not None else dims
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in dims])
    out = grouped.agg(*metrics, *[F.grouping(c).alias(f"_g_{c}") for c in label_cols])
    relabel = []
    for c in out.columns:
        if c.startswith("_g_"):
            continue
        if c in label_cols:
            label = all_value[c] if isinstance(all_value, dict) else all_value
            relabel.append(F.when(F.col(f"_g_{c}") == 1, F.lit(label).cast(df.schema[c].dataType))
                           .otherwise(F.col(c)).alias(c))
        else:
            relabel.append(F.col(f"`{c}`"))
    return out.select(*relabel)


def cube_sets(fixed: Sequence[str], dims: Sequence[str]) -> list[list[str]]:
    """All subsets of ``dims``, each with the ``fixed`` columns: the sets of a cube."""
    sets: list[list[str]] = []
    n = len(dims)
    for mask in range((1 << n) - 1, -1, -1):
        sets.append(list(fixed) + [d for i, d in enumerate(dims) if mask & (1 << (n - 1 - i))])
    return sets


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    method: str = "row_number", rank_col: str = "rank_no") -> DataFrame:
    """Top ``k`` rows per group.

    ``method`` is ``row_number`` (exactly k, ties broken by the order), ``rank``
    (ties share a rank and may exceed k) or ``dense_rank``.  The rank filter
    lets Spark apply a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)


def align_metrics(frames: Iterable[DataFrame], keys: Sequence[str], fill=0) -> DataFrame:
    """Metric tables with one row per key side by side; absent metrics become ``fill``, and NULL keys meet."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    metric_cols = [c for c in out.columns if c not in keys]
    out = out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in metric_cols])
    return out.fillna(fill, subset=metric_cols) if fill is not None else out


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count (empty when unique)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise before publishing when a key repeats; the error names up to five, ``check_unique`` lists all."""
    dups = check_unique(df, keys)
    sample = dups.limit(5).collect()
    if sample:
        raise ValueError(f"{what}: key {list(keys)} repeats, e.g. {[r.asDict() for r in sample]}")
