import datetime as dt
import decimal
import json
import os

from pyspark.sql import functions as F

from tessera.functions import codes, geo, numeric, text
from tessera.functions.time import iso_week_label, local_day, week_start
from tessera.operators import behaviour, cdc, joins, relational
from tessera.plans import checks, wallet
from tessera.sources import files, sinks


# ---------------------------------------------------------------- change capture edge cases

def _changes(spark, rows):
    return spark.createDataFrame(rows, "id bigint, status int, __ts_ms bigint, __file string, __pos string, "
                                       "__deleted string")


def test_current_state_orders_positions_numerically_and_handles_deletes(spark):
    rows = [
        (1, 1, 100, "f1", "9", "false"), (1, 2, 100, "f1", "12", "false"),      # '12' is after '9'
        (2, 1, 100, "f1", "5", "false"), (2, 1, 200, "f1", "6", "true"),        # deleted
        (2, 3, 150, "f1", "7", "false"),                                          # older change arriving late
        (3, 1, 100, "f1", "1", "false"), (3, 1, 200, "f1", "2", "true"), (3, 4, 300, "f2", "1", "false"),  # re-insert
        (3, 4, 300, "f2", "1", "false"),                                          # exact repeat
    ]
    df = _changes(spark, rows)
    now = {r.id: r.status for r in cdc.current_state(df, ["id"]).collect()}
    assert now == {1: 2, 3: 4}
    kept = {r.id: r.status for r in cdc.current_state(df, ["id"], deletes="ignore").collect()}
    assert kept == {1: 2, 2: 3, 3: 4}
    past = {r.id: r.status for r in cdc.current_state(df, ["id"], as_of_ms=199).collect()}
    assert past == {1: 2, 2: 3, 3: 1}


def test_merge_snapshot_newer_or_equal_delta_wins(spark):
    prev = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], "id int, v int, x string")
    delta = spark.createDataFrame([(1, 5, "A"), (2, 20, "B"), (4, 1, "D")], "id int, v int, x string")
    out = {r.id: r.x for r in cdc.merge_snapshot(prev, delta, ["id"], [F.col("v")]).collect()}
    assert out == {1: "a", 2: "B", 3: "c", 4: "D"}


def test_first_seen_never_changes_stored_rows(spark):
    ev = spark.createDataFrame([(1, 5), (1, 3), (2, 7)], "k int, t int")
    first = cdc.first_seen(None, ev, ["k"], [F.col("t")])
    later = spark.createDataFrame([(1, 1), (3, 9)], "k int, t int")
    added = cdc.first_seen(first, later, ["k"], [F.col("t")])
    assert sorted(map(tuple, added.collect())) == [(3, 9)]


# ---------------------------------------------------------------- ordered operators


def test_state_durations_close_at_day_end(spark):
    base = 1772323200
    rows = [(1, base + 100, "on"), (1, base + 400, "off"), (1, base + 1000, "on")]
    out = sorted((r.start_ts, r.secs) for r in behaviour.state_durations(
        spark.createDataFrame(rows, "d int, ts bigint, s string"), "d", "ts", "s", "on", "off").collect())
    assert out == [(base + 100, 300), (base + 1000, 86400 - 1000)]


# ---------------------------------------------------------------- relational helpers

def test_grouping_sets_keep_real_nulls_apart_from_totals(spark):
    df = spark.createDataFrame([(1, None, 1), (1, 2, 1), (2, 2, 1)], "c int, s int, v int")
    out = relational.grouping_sets_metrics(df, [["c", "s"], ["c"], []], [F.sum("v").alias("v")],
                                           label_cols=["c", "s"])
    rows = {(r.c, r.s): r.v for r in out.collect()}
    assert rows[(1, None)] == 1 and rows[(1, -10000)] == 2 and rows[(-10000, -10000)] == 3


def test_null_aware_anti_join_and_flag(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,)], "k int")
    b_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r.k for r in joins.anti_join(a, b, ["k"], null_aware=True).collect()) == [2]
    assert joins.anti_join(a, b_null, ["k"], null_aware=True).count() == 0
    assert sorted((r.k is None, r.k) for r in joins.anti_join(a, b, ["k"]).collect()) == [(False, 2), (True, None)]
    flags = {r.k: r.exists for r in joins.flag_exists(a, b, ["k"]).collect()}
    assert flags == {1: True, 2: False, None: False}


def test_join_snapshot_uses_floor_day(spark):
    fact = spark.createDataFrame([(1, dt.date(2026, 2, 1)), (1, dt.date(2026, 3, 2))], "k int, day date")
    dim = spark.createDataFrame([(1, dt.date(2026, 3, 1), "x"), (1, dt.date(2026, 3, 2), "y")],
                                "k int, snap date, v string")
    out = joins.join_snapshot(fact, dim, ["k"], "day", "snap", floor_day=F.lit(dt.date(2026, 3, 1)))
    assert sorted((r.day, r.v) for r in out.collect()) == [(dt.date(2026, 2, 1), "x"), (dt.date(2026, 3, 2), "y")]


def test_join_time_bucket(spark):
    a = spark.createDataFrame([("Lagos", 1000), ("abuja", 1700)], "city string, t bigint")
    b = spark.createDataFrame([("lagos", 1100, 3)], "bcity string, bt bigint, rain int")
    out = joins.join_time_bucket(a, b, "t", "bt", 600, [F.lower(a["city"]) == b["bcity"]])
    assert sorted((r.city, r.rain) for r in out.collect()) == [("Lagos", 3), ("abuja", None)]


# ---------------------------------------------------------------- column functions

def test_text_and_number_helpers(spark):
    # Made-up phone numbers in several national and international forms.
    df = spark.createDataFrame([("+234 803 123 4567",), ("2348031234567",), ("8031234567",), ("08031234567",)],
                               "p string")
    assert {r[0] for r in df.select(text.normalize_phone("p")).collect()} == {"08031234567"}
    row = spark.range(1).select(
        text.reversed_key(F.lit(11000000295)).alias("k"), text.reversed_key(F.lit("12345678901234567890")).alias("k2"),
        text.plain_number(F.lit(0.000184)).alias("p1"), text.plain_number(F.lit(10.0)).alias("p2"),
        text.clean_code(F.lit("  cash\t in ")).alias("c"), text.normalize_reason(F.lit("  Too   LONG\t wait ")).alias("r"),
        numeric.safe_ratio(F.lit(1), F.lit(0)).alias("z"), numeric.duration_text(F.lit(3723)).alias("d"),
        numeric.round_scaled(F.lit(9.82045), 4).alias("rs"),
    ).first()
    assert row.k == "5920000001100000" and len(row.k2) == 16
    assert (row.p1, row.p2, row.c, row.r, row.z, row.d) == ("0.000184", "10.0", "CASH IN", "too long wait", 0.0,
                                                            "1h:2m:03s")
    assert row.rs == 9.8204


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.range(1).select(local_day(F.lit(1772321400), F.lit(1)).alias("d"),
                                  iso_week_label(F.lit(dt.date(2021, 1, 3))).alias("w"),
                                  week_start(F.lit(dt.date(2026, 3, 1))).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2026, 3, 1) and r.w == "2020-W53" and r.m == dt.date(2026, 2, 23)


def test_lists_json_and_decrypt(spark):
    df = spark.createDataFrame([(1, "a, b,,c", [1, 2, 3], [10, 20], '{"x": "7"}')],
                               "id int, l string, ids array<int>, dist array<int>, j string")
    assert [r.item for r in codes.explode_list(df, "l", "item").collect()] == ["a", "b", "c"]
    z = codes.explode_zipped(df.select("id", "ids", "dist"), ["ids", "dist"]).collect()
    assert [(r.ids, r.dist) for r in z] == [(1, 10), (2, 20)]
    assert df.select(codes.json_fields("j", {"x": "bigint"})["x"]).first()[0] == 7
    assert df.select(codes.decode(F.lit(2), {1: "one", 2: "two"}, "other")).first()[0] == "two"
    key = "0123456789abcdef"  # made-up key for the test
    enc = spark.range(1).select(F.hex(F.aes_encrypt(F.lit("5399831234567890"), F.lit(key), F.lit("ECB"))).alias("h"))
    assert enc.select(codes.decrypt_prefix("h", key)).first()[0] == "539983"
    assert enc.select(codes.decrypt_prefix(F.lit("zz"), key)).first()[0] is None


def test_local_time_and_bounds(spark):
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc), "NG")],
                               "ts timestamp, c string")
    r = ts.select(codes.local_time("ts", "c", {"NG": 1, "KE": 3}).alias("l")).first()
    assert r.l == dt.datetime(2026, 3, 2, 0, 30)
    assert codes.local_hour_bounds(0, {"NG": 1, "KE": 3}) == (3600, 10800)


def test_haversine_and_grid(spark):
    r = spark.range(1).select(geo.haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("m")).first()
    assert abs(r.m - 111319.49) < 1.0


# ---------------------------------------------------------------- behaviour operators

def test_payout_days_rules_contacts_and_tags(spark):
    pay = spark.createDataFrame([(1, "2026-03-01,2026-03-02", 10.0, -1.0), (1, "2026-03-02", 5.0, 0.0)],
                                "driver_id int, days string, reward double, adjustment double")
    s = {r.day.isoformat(): (r.reward, r.payouts) for r in behaviour.settle_payouts(pay).collect()}
    assert s == {"2026-03-01": (10.0, 1), "2026-03-02": (15.0, 2)}
    tiers = [{"start": 5, "end": 8, "reward": 2.5}, {"start": 9, "end": 12, "reward": 4}]
    rules = json.dumps([{"use_type": [1, 2], "option": [{"driver_tag": 7, "rewards": tiers}, {"driver_tag": 8, "rewards": []}]}])
    fr = behaviour.flatten_json_rules(spark.createDataFrame([(1, rules), (2, rules[:-9]), (3, None), (4, "[]")], "rid int, rule string"), "rule").collect()
    assert sorted((r.rid, r.use_type, r.driver_tag, r.tier_start, r.tier_end, r.reward) for r in fr) == [
        (1, u, *tier) for u in "12" for tier in ((7, 5, 8, decimal.Decimal("2.50")), (8, None, None, None))]
    # Made-up call records: JSON lists of called numbers.
    calls = spark.createDataFrame([(1, 1772323200, json.dumps(["n1", "n2", "n1"])),
                                   (1, 1772323200 - 40 * 86400, json.dumps(["old"]))],
                                  "u int, ts bigint, contacts string")
    tc = behaviour.top_contacts(calls, "u", "ts", "contacts", F.lit(dt.date(2026, 3, 1)), k=1).collect()
    assert [(r.number, r.calls) for r in tc] == [("n1", 2)]
    orders = spark.createDataFrame([(1, ["x", "y", "z"]), (2, ["p", "q"]), (3, ["p"])], "o int, tags array<string>")
    flagged, per_tag = behaviour.fraud_tags(orders, "o", "tags", ("p", "q"))
    assert {r.o: r.is_fraud for r in flagged.collect()} == {1: True, 2: True, 3: False}
    assert {r.tag: r.orders for r in per_tag.collect()}["p"] == 2


def test_schema_evolution_maps_types_and_adds_columns(spark):
    old = spark.createDataFrame([(1, "12.5")], "id bigint, amount string")
    out = behaviour.evolve_schema(old, [("id", "bigint unsigned"), ("amount", "decimal(12,3)"), ("note", "json")])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "decimal(12,3)", "string"]
    r = out.first()
    assert float(r.amount) == 12.5 and r.note is None


# ---------------------------------------------------------------- sources and sinks

def test_readers_round_trip(spark, scratch):
    base = f"{scratch}/readers"
    os.makedirs(base, exist_ok=True)
    with open(f"{base}/raw.txt", "w") as fh:
        fh.write("1\x01alpha, with comma\x01\\N\n2\x01beta\x013\n")
    d = files.read_delimited(spark, f"{base}/raw.txt", "id int, name string, n int").orderBy("id").collect()
    assert [(r.id, r.name, r.n) for r in d] == [(1, "alpha, with comma", None), (2, "beta", 3)]
    with open(f"{base}/events.json", "w") as fh:
        fh.write('{"a": 1, "b": {"c": "x"}}\n{"a": 2, "b": \n')
    j = files.read_json_lines(spark, f"{base}/events.json", "a int, b struct<c: string>").collect()
    assert sorted((r.a, r._corrupt_record is None) for r in j if r.a is not None) == [(1, True)]
    assert any(r._corrupt_record for r in j)
    with open(f"{base}/report.csv", "w") as fh:
        fh.write('install_time,media,cost\n2026-03-01,"media, a",1.5\n')
    c = files.read_csv_report(spark, f"{base}/report.csv", "install_time date, media string, cost double").first()
    assert c.media == "media, a"
    df = spark.createDataFrame([(1, "2026-03-01", "23"), (2, "2026-03-02", "01"), (3, "2026-03-02", "05")],
                               "id int, dt string, hour string")
    for fmt in ("parquet", "orc"):
        files.write_columnar(df, f"{base}/t_{fmt}", fmt, ["dt", "hour"])
        got = files.scan_partitions(spark, f"{base}/t_{fmt}", "2026-03-01 22", "2026-03-02 02", fmt=fmt)
        assert sorted(r.id for r in got.collect()) == [1, 2]
    pred = files.incremental_predicate(dt.date(2026, 3, 10), "created", "updated", epoch=True)
    assert "1773100800" in pred and "1773187200" in pred


def test_overwrite_partitions_rerun_and_empty_partition(spark, scratch):
    path = f"{scratch}/ow"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    sinks.overwrite_partitions(df, path, ["p"])
    sinks.overwrite_partitions(spark.createDataFrame([(3, "a")], "v int, p string"), path, ["p"],
                               expected=[{"p": "a"}, {"p": "c"}])
    assert sorted((r.v, r.p) for r in spark.read.parquet(path).collect()) == [(2, "b"), (3, "a")]
    sinks.overwrite_partitions(spark.createDataFrame([], "v int, p string"), path, ["p"], expected=[{"p": "b"}])
    assert sorted((r.v, r.p) for r in spark.read.parquet(path).collect()) == [(3, "a")]
    try:
        sinks.overwrite_partitions(spark.createDataFrame([(1, "a"), (1, "a")], "v int, p string"), path, ["p"],
                                   unique_keys=["v"])
        raise AssertionError("duplicate keys must not be published")
    except ValueError:
        pass


def test_upsert_and_kv_export(spark, scratch):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    u = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, sinks.upsert_by_key(t, u, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    out_dir = f"{scratch}/kv"
    os.makedirs(out_dir, exist_ok=True)

    def writer(batch):
        with open(f"{out_dir}/{os.getpid()}-{id(batch)}.jsonl", "a") as fh:
            for key, row in batch:
                fh.write(json.dumps({"key": key, "v": row["v"]}) + "\n")

    sinks.kv_export(u, "k", writer)
    got = []
    for f in os.listdir(out_dir):
        with open(f"{out_dir}/{f}") as fh:
            got += [json.loads(x) for x in fh]
    assert sorted((g["key"], g["v"]) for g in got) == [(2, "B"), (3, "C")]


# ---------------------------------------------------------------- run-level jobs

def test_quality_gate_storage_and_unified_ledger(spark, small_dir):
    gate = {r.check_name: r for r in checks.quality_gate(spark, small_dir).collect()}
    assert gate["gate"].findings == sum(1 for r in gate.values() if r.status == "fail" and r.check_name != "gate")
    vol = {r.dataset: r for r in checks.storage_volume(spark, small_dir).collect()}
    assert vol["ride_changes"].bytes == os.path.getsize(f"{small_dir}/ride_changes.parquet")
    u = wallet.unify_ledger(spark, small_dir)
    assert u.where("direction = 'in' AND signed_amount < 0").count() == 0
    assert u.count() == wallet.wallet_transaction_state(spark, small_dir).count()


def test_columns_that_only_one_export_has_survive(spark):
    old = spark.createDataFrame([(1, "5", 7, 2)], "ID int, amount string, level int, code int")
    new = spark.createDataFrame([(2, 6, 8.5, "x", [1])], "id bigint, amount int, level double, code string, tags array<int>")
    out = behaviour.read_evolving([old, new], [("id", "bigint"), ("amount", "decimal(10,2)")])
    assert out.dtypes == [("id", "bigint"), ("amount", "decimal(10,2)"), ("level", "double"), ("code", "string"), ("tags", "array<int>")]
    assert sorted(map(tuple, out.collect())) == [(1, decimal.Decimal(5), 7.0, "2", None), (2, decimal.Decimal(6), 8.5, "x", [1])]
