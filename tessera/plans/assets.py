"""Company assets such as phones, helmets and boxes that warehouses hand out to riders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import latest_per_key

#: States of an asset: in a warehouse (also when handed back), with a rider, lost (also when paid for), deleted.
IN_STOCK, WITH_RIDER, LOST, DELETED = (1, 5), 6, (50, 51), 99


def asset_inventory(items: DataFrame, types: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Assets per type, warehouse and retrieval state (whether a rider has handed them back before).

    ``items`` has sn (the serial number), property_id, ware_id, status, retrieved_num and update_time;
    its newest version of each asset counts.  ``types`` has property_id and property_name,
    ``warehouses`` has ware_id and ware_name.  Assets of an unknown type or warehouse stay, without a name.
    They are counted before the names are joined, so only the counts are shuffled again.
    """
    state = F.col("status")
    current = latest_per_key(items.select("sn", "property_id", "ware_id", "status", "retrieved_num", "update_time"), ["sn"], ["update_time"])
    retrieved = F.coalesce(F.col("retrieved_num") > 0, F.lit(False))
    counts = current.where(~state.eqNullSafe(DELETED)).groupBy("property_id", "ware_id", retrieved.alias("is_retrieved")).agg(
        F.count("*").alias("assets"), F.count_if(state.isin(*IN_STOCK)).alias("in_stock"),
        F.count_if(state == WITH_RIDER).alias("with_riders"), F.count_if(state.isin(*LOST)).alias("lost"))
    return (counts.join(types.select("property_id", "property_name"), "property_id", "left")
            .join(warehouses.select("ware_id", "ware_name"), "ware_id", "left")
            .select("property_id", "property_name", "ware_id", "ware_name", "is_retrieved", "assets", "in_stock", "with_riders", "lost"))
