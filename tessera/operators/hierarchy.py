"""Parent-pointer hierarchies: ancestor walks and per-level flattening.

Each hop joins the walking frontier with the tree; Spark broadcasts the tree
if its size in bytes allows.  Hops are unrolled lazily in
blocks; one count per block checks whether any walk is still going, so a
deep or corrupt tree cannot loop forever (a repeated id ends its walk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def ancestor_walks(tree: DataFrame, id_col: str = "id", parent_col: str = "leader_id", level_col: str = "job_id",
                   block: int = 8) -> DataFrame:
    """For every member, the walk up its parent pointers as an array of (id, level) structs.

    The walk starts at the member, follows ``parent_col`` and stops at 0 (or
    NULL), at a parent that is not on file, or when an id would repeat.
    """
    nodes = tree.select(F.col(id_col).alias("_nid"), F.col(parent_col).alias("_npar"), F.col(level_col).alias("_nlvl"))
    state = tree.select(
        F.col(id_col).alias("member"),
        F.array(F.struct(F.col(id_col).alias("id"), F.col(level_col).alias("level"))).alias("walk"),
        F.col(parent_col).alias("next_id"),
    )
    hops = 0
    while True:
        for _ in range(block):
            j = state.join(nodes, F.col("next_id") == F.col("_nid"), "left")
            seen = F.array_contains(F.transform("walk", lambda s: s["id"]), F.col("next_id"))
            go = F.col("_nid").isNotNull() & (F.col("next_id") != 0) & ~seen
            state = j.select(
                "member",
                F.when(go, F.array_append("walk", F.struct(F.col("_nid").alias("id"), F.col("_nlvl").alias("level"))))
                .otherwise(F.col("walk")).alias("walk"),
                F.when(go, F.col("_npar")).alias("next_id"),
            )
            hops += 1
        if hops % (block * 4) == 0:
            checkpoint_root(tree.sparkSession)
            state = state.checkpoint(eager=True)
        still = state.where(F.col("next_id").isNotNull() & (F.col("next_id") != 0)).limit(1).count()
        if not still:
            return state.select("member", "walk")


def flatten_levels(walks: DataFrame, levels=range(1, 7), prefix: str = "level_") -> DataFrame:
    """One column per level: the nearest member of the walk at that level (NULL if none)."""
    def at_level(k):
        return lambda s: s["level"] == k

    cols = [F.try_element_at(F.filter("walk", at_level(k)), F.lit(1))["id"].alias(f"{prefix}{k}_id") for k in levels]
    return walks.select("member", *cols, F.size("walk").cast("int").alias("depth"))
