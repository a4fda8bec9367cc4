"""Cases with expected rows worked out by hand: long chains, repeated states, NULL keys and empty feeds."""

import datetime as dt

from tessera.functions.codes import collect_joined
from tessera.operators.behaviour import state_durations
from tessera.operators.hierarchy import ancestor_walks
from tessera.operators.relational import align_metrics
from tessera.plans.checks import volume_checks


def test_a_chain_is_followed_to_its_top(spark):
    tree = spark.createDataFrame([(k, k - 1, 1) for k in range(1, 41)], "id long, leader_id long, job_id int")
    sizes = {r.member: len(r.walk) for r in ancestor_walks(tree).collect()}
    assert sizes == {k: k for k in range(1, 41)}


def test_a_state_reported_twice_counts_once(spark):
    log = spark.createDataFrame([(1, 100, "on"), (1, 200, "on"), (1, 500, "off")], "who int, ts long, state string")
    assert [(r.start_ts, r.secs) for r in state_durations(log, "who", "ts", "state", "on", "off").collect()] == [(100, 400)]


def test_joined_values_are_distinct_and_null_keys_meet(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "a")], "k int, at int, v string")
    assert collect_joined(rows, ["k"], "v", ["at"], distinct=True).first().v == "a,b"
    a, b = (spark.createDataFrame([(None, n)], f"k int, {c} int") for c, n in (("x", 1), ("y", 2)))
    assert [tuple(r) for r in align_metrics([a, b], ["k"]).collect()] == [(None, 1, 2)]


def test_an_empty_feed_fails_every_day(spark):
    empty = spark.createDataFrame([], "dt string, rows long, table_name string")
    out = volume_checks(empty, ["a", "b"], dt.date(2026, 3, 8), dt.date(2026, 3, 10)).collect()
    assert len(out) == 6 and {r.status for r in out} == {"fail"}
