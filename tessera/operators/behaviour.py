"""Entity behaviour operators: duty spans, payout days, top contacts, nested rules, fraud tags,
schema evolution and ledger unification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.codes import split_list
from tessera.functions.time import day_start_seconds, epoch_day


def state_durations(log: DataFrame, entity: str, ts: str, state: str, on, off,
                    ties: Sequence[str] = ()) -> DataFrame:
    """Seconds from each ``on`` record to the next ``off`` record of the same entity and day.

    A span still open at the end of the day closes at midnight (UTC).
    Records are first reduced to state changes per entity-day, so the window
    holds one entity's records of one day.  ``ties`` orders records of the same time.
    """
    d = log.withColumn("_day", epoch_day(ts))
    w = Window.partitionBy(entity, "_day").orderBy(ts, *ties)
    before = F.lag(state).over(w)
    d = d.withColumn("_changed", before.isNull() | (before != F.col(state))).where("_changed").drop("_changed")
    marked = d.withColumn("_next_off", F.min(F.when(F.col(state) == off, F.col(ts))).over(
        w.rowsBetween(1, Window.unboundedFollowing)))
    ons = marked.where(F.col(state) == on)
    end = F.coalesce(F.col("_next_off"), day_start_seconds("_day") + 86400)
    return ons.select(entity, F.col("_day").alias("day"), F.col(ts).alias("start_ts"), end.alias("end_ts"),
                      (end - F.col(ts)).alias("secs"))


def settle_payouts(payouts: DataFrame, days_col: str = "days", amount_cols: Sequence[str] = ("reward", "adjustment"),
                   key: str = "driver_id") -> DataFrame:
    """Expand each payout's list of days (comma text or array) and total the amounts per entity and day."""
    col = F.col(days_col)
    days = split_list(days_col) if isinstance(payouts.schema[days_col].dataType, T.StringType) else col
    ex = payouts.select(key, *amount_cols, F.explode(days).alias("day"))
    return ex.groupBy(key, F.col("day").cast("date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in amount_cols], F.count(F.lit(1)).alias("payouts"))


def top_contacts(calls: DataFrame, user: str, call_ts: str, contacts_json: str, as_of_day: Column, days: int = 15,
                 k: int = 10) -> DataFrame:
    """Each user's ``k`` most-called numbers over ``days`` days, from JSON lists of called numbers.

    Calls are reduced to (user, number) counts before ranking, and the rank
    filter is applied per partition before the shuffle.
    """
    in_window = (epoch_day(call_ts) > F.date_sub(as_of_day, days)) & (epoch_day(call_ts) <= as_of_day)
    nums = F.from_json(F.col(contacts_json), "array<string>")
    ex = calls.where(in_window).select(user, F.explode(nums).alias("number")).where(F.col("number").isNotNull())
    counts = ex.groupBy(user, "number").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy(user).orderBy(F.col("calls").desc(), F.col("number"))
    return counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)


#: Reward rules as JSON: the use types that a rule is for and, per driver tag, rewards for ranges of a score.
REWARD_RULE_SCHEMA = ("ARRAY<STRUCT<use_type: ARRAY<STRING>, option: ARRAY<STRUCT<driver_tag: BIGINT, "
                      "rewards: ARRAY<STRUCT<start: BIGINT, end: BIGINT, reward: DECIMAL(10,2)>>>>>>")


def flatten_json_rules(df: DataFrame, col: str) -> DataFrame:
    """Nested reward rules to one row per use type and driver tag, with the first reward: tier_start, tier_end and reward.

    A tag without rewards keeps its row with nulls; malformed rules, and rules without a use type or tag, give no rows.
    """
    keep = [c for c in df.columns if c != col]
    rules = df.select(*keep, F.explode(F.from_json(F.col(col), REWARD_RULE_SCHEMA)).alias("_rule"))
    options = rules.select(*keep, F.explode("_rule.use_type").alias("use_type"), F.col("_rule.option").alias("_option"))
    first = F.get("_tag.rewards", F.lit(0))
    return options.select(*keep, "use_type", F.explode("_option").alias("_tag")).select(
        *keep, "use_type", F.col("_tag.driver_tag").alias("driver_tag"), first["start"].alias("tier_start"), first["end"].alias("tier_end"), first["reward"].alias("reward"))


def fraud_tags(orders: DataFrame, key: str, tags: str, pair: tuple[str, str], min_tags: int = 3) -> tuple[DataFrame,
                                                                                                       DataFrame]:
    """Flag orders with ``min_tags`` or more distinct tags, or with both tags of ``pair``; count orders per tag."""
    t = F.array_distinct(F.col(tags))
    flagged = orders.select(key, t.alias(tags), (
        (F.size(t) >= min_tags) | (F.array_contains(t, pair[0]) & F.array_contains(t, pair[1]))).alias("is_fraud"))
    per_tag = flagged.select(key, "is_fraud", F.explode(tags).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_fraud").alias("fraud_orders"))
    return flagged, per_tag


# Source (database) type names and the Spark type each becomes; anything else is read as text.
SOURCE_TYPES = {
    "tinyint": "tinyint", "smallint": "smallint", "int": "int", "integer": "int", "mediumint": "int",
    "bigint": "bigint", "float": "float", "double": "double", "boolean": "boolean", "bit": "boolean",
    "date": "date", "datetime": "timestamp", "timestamp": "timestamp",
}

NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double")


def map_source_type(source_type: str) -> str:
    """Spark type for a source column type; decimals keep their precision and scale, unknown types become string."""
    t = source_type.strip().lower()
    if t.startswith("decimal") or t.startswith("numeric"):
        inner = t[t.find("("):] if "(" in t else "(10,0)"
        return "decimal" + inner.replace(" ", "")
    base = t.split("(")[0].replace(" unsigned", "").strip()
    return SOURCE_TYPES.get(base, "string")


def evolve_schema(df: DataFrame, target: Sequence[tuple[str, str]]) -> DataFrame:
    """Read an older or newer raw table under the target column list of (name, source type).

    Columns are matched by name; columns the data lacks are added as NULL of
    the target type, types are cast with ``try_cast`` (bad values become
    NULL) and columns unknown to the target are dropped.
    """
    return df.select(*_target_columns(df, target))


def _target_columns(df: DataFrame, target: Sequence[tuple[str, str]]) -> list[Column]:
    have = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for name, typ in target:
        spark_type = map_source_type(typ)
        src = have.get(name.lower())
        c = F.col(src).try_cast(spark_type) if src else F.lit(None).cast(spark_type)
        cols.append(c.alias(name))
    return cols


def unify_ledger(ledger: DataFrame, directions: Mapping[str, str], service: str = "service") -> DataFrame:
    """Map every transaction kind to one originator/counterparty schema with a money direction.

    ``directions`` maps a cleaned service name to ``out`` (money leaves the
    originator) or ``in`` (money reaches the originator); other services are
    ``internal``.  ``signed_amount`` is negative when money leaves the
    originator and 0 unless the transaction succeeded.
    """
    dmap = F.create_map(*[x for k, v in directions.items() for x in (F.lit(k), F.lit(v))])
    direction = F.coalesce(F.try_element_at(dmap, F.col(service)), F.lit("internal"))
    has_cp = F.col("affiliate_id").isNotNull() & (F.trim("affiliate_id") != "")
    sign = F.when(F.col("order_status") != "SUCCESS", 0).when(direction == "out", -1).when(direction == "in", 1).otherwise(0)
    return ledger.select(
        "order_no", F.col(service).alias("service"), "order_status",
        F.col("originator_id"), F.col("originator_type"),
        F.when(has_cp, F.col("affiliate_id")).alias("counterparty_id"),
        F.when(has_cp, F.col("affiliate_type")).alias("counterparty_type"),
        direction.alias("direction"), "amount", (F.col("amount") * sign).alias("signed_amount"),
        "create_time")


def wider_type(spark: SparkSession, types: Sequence[str]) -> str:
    """The type that holds values of all ``types``; text if they are of different kinds."""
    if len(set(types)) == 1:
        return types[0]
    if all(t in NUMBERS or t.startswith("decimal") for t in types):
        both = F.coalesce(*(F.lit(None).cast(t) for t in types))
        return spark.range(0).select(both.alias("x")).schema["x"].dataType.simpleString()
    return "string"


def read_evolving(frames: Sequence[DataFrame], target: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Exports of one raw table taken under different source schemas, read as one table.

    The columns of ``target`` come first, with their types.  Columns that only the exports have
    follow in the order in which they first appear, each with a type wide enough for all exports.
    """
    known = {name.lower() for name, _ in target}
    added: dict[str, list] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name.lower() not in known:
                added.setdefault(field.name.lower(), [field.name]).append(field.dataType.simpleString())
    types = {key: wider_type(frames[0].sparkSession, kinds) for key, (_, *kinds) in added.items()}
    out = None
    for f in frames:
        have = {c.lower(): c for c in f.columns}
        extra = [(F.col(f"`{have[key]}`") if key in have else F.lit(None)).cast(types[key]).alias(names[0]) for key, names in added.items()]
        e = f.select(*_target_columns(f, target), *extra)
        out = e if out is None else out.unionByName(e)
    return out
