"""Change capture: ordering change records, current state, history and merges.

A change record is a full row image plus capture metadata: the change time in
ms (``__ts_ms``), the log file (``__file``), the position in it (``__pos``,
integer text) and a delete flag (``__deleted``).  The newest record is the
one with the greatest (time, file, position) - position compared as a
number, so '12' comes after '9'.  The arrival partition plays no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import earliest_per_key, latest_per_key


def position_number(col: str = "__pos") -> Column:
    """Log position text as an integer."""
    return F.col(col).cast("decimal(38,0)")


def change_order(ts_col: str = "__ts_ms", file_col: str = "__file", pos_col: str = "__pos") -> list[Column]:
    """Ordering of change records, oldest to newest."""
    return [F.col(ts_col), F.col(file_col), position_number(pos_col)]


def is_delete(col: str = "__deleted") -> Column:
    """Delete marker of a change record (the text 'true')."""
    return F.col(col) == "true"


def current_state(changes: DataFrame, keys: Sequence[str], deletes: str = "apply",
                  as_of_ms: int | None = None, ts_col: str = "__ts_ms") -> DataFrame:
    """Current row per key from a change log.

    ``deletes='apply'`` drops a key whose newest record is a delete (a newer
    re-insert brings it back, an older record arriving late cannot).
    ``deletes='ignore'`` discards delete records first, so the key keeps its
    latest non-deleted image.  ``as_of_ms`` rebuilds the state as it stood at
    that instant.  Exact repeated records have no effect.
    """
    if deletes not in ("apply", "ignore"):
        raise ValueError("deletes must be 'apply' or 'ignore'")
    src = changes
    if as_of_ms is not None:
        src = src.where(F.col(ts_col) <= F.lit(as_of_ms))
    if deletes == "ignore":
        src = src.where(~is_delete())
    latest = latest_per_key(src, keys, change_order(ts_col))
    if deletes == "apply":
        latest = latest.where(~is_delete())
    return latest


def history_rows(changes: DataFrame) -> DataFrame:
    """Distinct change records: exact repeats collapse, nothing else is dropped."""
    return changes.dropDuplicates()


def merge_snapshot(prev: DataFrame, delta: DataFrame, keys: Sequence[str], version: Sequence,
                   prefer_delta_on_tie: bool = True) -> DataFrame:
    """Previous snapshot plus a delta; per key the greater ``version`` wins.

    On equal versions the delta row wins when ``prefer_delta_on_tie``.  Keys
    only in one side are kept.  One shuffle on the key.
    """
    tag = F.lit(1 if prefer_delta_on_tie else 0)
    a = prev.withColumn("_src", F.lit(0) if prefer_delta_on_tie else F.lit(1))
    b = delta.withColumn("_src", tag)
    merged = latest_per_key(a.unionByName(b), keys, [*version, F.col("_src")])
    return merged.drop("_src")


def first_seen(prev: DataFrame | None, events: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Rows for keys never seen before: the earliest event of each new key.

    ``prev`` is the stored table (or None on the first run); existing rows are
    never changed, and a rerun of the same events adds nothing.
    """
    firsts = earliest_per_key(events, keys, order)
    if prev is None:
        return firsts
    return firsts.join(prev.select(*keys), list(keys), "left_anti")


def last_seen(prev: DataFrame, today: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Stored last-visit rows updated by today's latest rows; newest wins."""
    return latest_per_key(prev.unionByName(today), keys, order)


def bootstrap_changes(snapshot: DataFrame, at_ms: int, file_name: str = "") -> DataFrame:
    """Wrap a full table dump in change metadata so it can seed a change history.

    The synthetic records sort before any real change at the same instant.
    """
    return (snapshot
            .withColumn("__ts_ms", F.lit(at_ms).cast("bigint"))
            .withColumn("__file", F.lit(file_name))
            .withColumn("__pos", F.lit("0"))
            .withColumn("__deleted", F.lit("false")))
