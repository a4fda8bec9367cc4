"""Published tables: the guarded daily run, boards with several writers, dumps, compaction and validity ranges."""

import datetime as dt
import glob
import itertools
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.functions.time import utc_day
from tessera.operators.joins import join_valid, valid_ranges
from tessera.plans import app_events, published, published_sql, ride_marts, ride_marts_sql, wallet, wallet_sql
from tessera.plans.rides import ride_order_fact
from tessera.sources.files import read_dump, write_dump
from tessera.sources.published import complete_days, read_board, write_columns
from tessera.sources.sinks import compact_table, overwrite_partitions
from tessera.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.fixture
def place(scratch):
    return f"{scratch}/{uuid.uuid4().hex}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (published.daily_ride_publish, published_sql.DAILY_RIDE_PUBLISH_SQL),
    (published.monitor_board, published_sql.MONITOR_BOARD_SQL),
    (ride_marts.cohort_retention_monthly, ride_marts_sql.COHORT_RETENTION_MONTHLY_SQL),
    (wallet.wallet_transaction_roles, wallet_sql.WALLET_TRANSACTION_ROLES_SQL),
])
def test_jobs_match_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.exists(path):
        pytest.skip(f"{folder} is not among the test data")
    assert_same(job(spark, path), duck_for(path), sql)


def files_of(root: str) -> dict:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def test_a_second_run_publishes_the_same_and_held_days_stay(spark, sf_dir, place):
    first = published.publish_ride_days(spark, sf_dir, place).collect()
    fact = lambda: sorted(map(str, spark.read.parquet(f"{place}/order_fact").collect()))
    cube = lambda: sorted(map(str, spark.read.parquet(f"{place}/kpi_cube").collect()))
    before = fact(), cube()
    days = [r["day"] for r in first]
    done = [r["day"] for r in first if r["status"] == "published"]
    assert complete_days(spark, f"{place}/order_fact", days) == complete_days(spark, f"{place}/kpi_cube", days) == done
    assert len(before[0]) == sum(r["fact_rows"] for r in first if r["status"] == "published")

    # earlier data of a day that is held now, made up for the test
    held = dt.date(2026, 4, 1)
    old = ride_order_fact(spark, sf_dir).limit(1).withColumn("local_day", F.lit(held))
    overwrite_partitions(old, f"{place}/order_fact", ["local_day"])
    again = published.publish_ride_days(spark, sf_dir, place, last=held).collect()
    assert again[:-1] == first and again[-1]["status"] == "held"
    left = spark.read.parquet(f"{place}/order_fact")
    assert left.where(F.col("local_day") == held).count() == 1
    assert (sorted(map(str, left.where(F.col("local_day") != held).collect())), cube()) == before
    assert spark.read.parquet(f"{place}/log").groupBy("run").count().count() == 2


def test_board_does_not_depend_on_the_order_of_writers(spark, small_dir):
    want = sorted(map(str, published.monitor_board(spark, small_dir).collect()))
    for order in list(itertools.permutations(published.BOARD))[1::2]:
        assert sorted(map(str, published.monitor_board(spark, small_dir, order).collect())) == want


def test_a_write_changes_only_its_own_columns_and_partitions(spark, place):
    sources = {"a": ["x"], "b": ["y", "z"]}
    write = lambda source, rows, names: write_columns(spark.createDataFrame(rows, f"k long, {names}"), place, source, ["k"], F.floor(F.col("k") / 10))
    board = lambda: {r["k"]: (r["x"], r["y"], r["z"]) for r in read_board(spark, place, ["k"], sources).collect()}
    write("a", [(1, 10), (2, 20), (15, 30)], "x long")
    assert board() == {1: (10, None, None), 2: (20, None, None), 15: (30, None, None)}
    write("b", [(2, 5, None), (33, 6, 7)], "y long, z long")
    before = files_of(place)
    write("a", [(2, 21)], "x long")
    after = files_of(place)
    assert board() == {1: (10, None, None), 2: (21, 5, None), 15: (30, None, None), 33: (None, 6, 7)}
    assert {f.split("/")[-3:-1][0] + f.split("/")[-2] for f in set(before) ^ set(after)} == {"source=a_part=0"}
    write("a", [(2, 21)], "x long")
    assert board()[2] == (21, 5, None)


def test_dumps_keep_values_of_any_kind(spark, place):
    # made-up texts that would break a quoted or escaped format
    texts = ["", None, "null", "\\N", ' "a" ', "a\tb\\", "a\r\nb", "x\x01y", "é 日本 😀", "  ", ","]
    rows = [(k, t, None if k % 2 else k, "07") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, t string, n long, hour string").withColumn("d", F.expr("CAST(k AS DECIMAL(10,2)) / 4").cast("decimal(10,2)"))
    write_dump(df, place)
    got = read_dump(spark, place, "k int, t string, n long, hour string, d decimal(10,2)")
    want = df.withColumn("t", F.translate("t", "\x01\r\n", "   "))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    with pytest.raises(Exception, match="fields"):
        read_dump(spark, place, "k int, t string").collect()


def test_imported_dump_equals_its_table(spark, small_dir):
    got = published.order_dump_import(spark, small_dir)
    src = read_table(spark, small_dir, "ride_changes").select(*published.DUMPED)
    src = src.select(*(F.translate(c, "\x01\r\n", "   ").alias(c) if kind == "string" else c for c, kind in src.dtypes))
    assert got.dtypes == src.dtypes
    assert got.exceptAll(src).count() == 0 == src.exceptAll(got).count()


def test_large_files_stay_and_small_ones_are_merged(spark, place):
    rows = lambda first, n, day: spark.range(first, first + n).select("id", F.sha2(F.col("id").cast("string"), 256).alias("t"), F.lit(day).alias("dt"))
    for first, n, day in [(0, 4000, "1"), (4000, 50, "1"), (5000, 50, "1"), (6000, 50, "1"), (7000, 50, "2")]:
        rows(first, n, day).coalesce(1).write.mode("append").partitionBy("dt").parquet(f"{place}/src")
    before = files_of(f"{place}/src")
    table = spark.read.schema("id long, t string, dt string").parquet(f"{place}/src")
    out = compact_table(spark, f"{place}/src", f"{place}/dest", ["dt"], 200_000, schema=table.schema)
    assert files_of(f"{place}/src") == before and len(files_of(f"{place}/dest")) == 1 and len(out.inputFiles()) == 3
    assert out.exceptAll(table).count() == 0 == table.exceptAll(out).count() and out.count() == 4200
    assert len(compact_table(spark, f"{place}/dest", f"{place}/none", ["dt"], 200_000).inputFiles()) == 1


def test_a_day_without_a_version_uses_the_one_before(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    versions = [("u", "early", at(5, 8)), ("u", "late", at(5, 20)), ("u", "new", at(9, 1)), ("v", "only", at(7, 1))]
    ranges = valid_ranges(spark.createDataFrame(versions, "who string, role string, since timestamp"), ["who"], "since", utc_day("since"))
    facts = [("u", d) for d in (4, 5, 6, 8, 9, 30)] + [("v", 1), ("x", 1), (None, 1), ("v", None)]
    table = spark.createDataFrame([(w, dt.date(2026, 3, d) if d else None) for w, d in facts], "who string, day date")
    got = {(r["who"], r["day"] and r["day"].day): r["role"] for r in join_valid(table, ranges, ["who"], F.col("day")).collect()}
    assert got == {("u", 4): "early", ("u", 5): "late", ("u", 6): "late", ("u", 8): "late", ("u", 9): "new", ("u", 30): "new",
                   ("v", 1): "only", ("x", 1): None, (None, 1): None, ("v", None): None}


def test_envelopes_of_all_versions_give_the_same_events(spark):
    common = {"user_id": " 7", "platform": "iOS", "app_version": None, "device_id": "", "channel": "x"}
    # made-up payloads, one of them broken on purpose
    events = [("1", "home_show", "p", "s", '{"a": "b\\"'), (None, "", None, None, None), ("1", "home_show", "p", "s", '{"a": "b\\"')]
    log = spark.createDataFrame([("1.1.1.1", 5, tuple(common.values()), events), ("x", 6, tuple(common.values()), []), ("y", 7, None, None)], read_table_schema())
    v0 = log.select(F.to_json(F.struct("common", "events")).alias("value"))
    v1 = log.select(F.to_json(F.struct(*(F.col(f"common.{a}").alias(b) for a, b in zip(common, ["uid", "p", "av", "did", "ch"])),
                                       F.transform("events", lambda e: F.struct(e["event_time"].alias("et"), e["event_name"].alias("en"), e["event_value"].alias("ev"))).alias("es"))).alias("value"))
    rows = app_events.read_envelopes(log, {"v0": v0, "v1": v1}).collect()
    assert len(rows) == 9
    every = [c for c in app_events.ENVELOPE_COLUMNS if c not in ("ip", "upload_ms", "page", "source")]
    by_version = {v: sorted(str([r[c] for c in every]) for r in rows if r["version"] == v) for v in ("current", "v0", "v1")}
    assert by_version["current"] == by_version["v0"] == by_version["v1"]
    assert {(r["version"], r["ip"], r["upload_ms"]) for r in rows} == {("current", "1.1.1.1", 5), ("v0", None, None), ("v1", None, None)}


def read_table_schema() -> str:
    from tessera.sources.tables import schema_of
    return schema_of("app_logs")
