import datetime as dt

import pytest

from tessera.operators.hierarchy import ancestor_walks, flatten_levels
from tessera.plans import loans, wallet
from tessera.plans import wallet_sql as q
from tests.compare import assert_same

CASES = [
    ("wallet_transaction_state", wallet.wallet_transaction_state, q.WALLET_TRANSACTION_STATE_SQL),
    ("wallet_transaction_summary", wallet.wallet_transaction_summary, q.WALLET_TRANSACTION_SUMMARY_SQL),
    ("party_legs", wallet.party_legs, q.PARTY_LEGS_SQL),
    ("commission_share", wallet.commission_share, q.COMMISSION_SHARE_SQL),
    ("cutoff_day_metrics", wallet.cutoff_day_metrics, q.CUTOFF_DAY_METRICS_SQL),
    ("first_transaction_users", wallet.first_transaction_users, q.FIRST_TRANSACTION_USERS_SQL),
    ("repurchase_windows", wallet.repurchase_windows, q.REPURCHASE_WINDOWS_SQL),
    ("wallet_period_metrics", wallet.wallet_period_metrics, q.WALLET_PERIOD_METRICS_SQL),
    ("ledger_service_pivot", wallet.ledger_service_pivot, q.LEDGER_SERVICE_PIVOT_SQL),
    ("ledger_metrics_long", wallet.ledger_metrics_long, q.LEDGER_METRICS_LONG_SQL),
    ("staff_hierarchy", wallet.staff_hierarchy, q.STAFF_HIERARCHY_SQL),
    ("hierarchy_rollup", wallet.hierarchy_rollup, q.HIERARCHY_ROLLUP_SQL),
    ("installment_status", loans.installment_status, q.INSTALLMENT_STATUS_SQL),
    ("delinquency_vintage", loans.delinquency_vintage, q.DELINQUENCY_VINTAGE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def test_walk_handles_skips_orphans_and_cycles(spark):
    rows = [
        (1, 0, 1), (2, 1, 2), (3, 2, 4),   # level 3 skipped between 2 and 4
        (4, 99, 5),                          # leader not on file
        (5, 6, 3), (6, 5, 2),                # two-person cycle
        (7, 3, 6),
    ]
    tree = spark.createDataFrame(rows, "id bigint, leader_id bigint, job_id int")
    flat = {r.member: r for r in flatten_levels(ancestor_walks(tree, block=2)).collect()}
    assert (flat[7].level_6_id, flat[7].level_4_id, flat[7].level_3_id, flat[7].level_2_id, flat[7].level_1_id,
            flat[7].depth) == (7, 3, None, 2, 1, 4)
    assert (flat[4].level_5_id, flat[4].depth) == (4, 1)
    assert (flat[5].level_3_id, flat[5].level_2_id, flat[5].depth) == (5, 6, 2)
    assert (flat[6].level_2_id, flat[6].level_3_id, flat[6].depth) == (6, 5, 2)


def test_first_transactions_only_gain_users(spark, sf_dir, scratch):
    path = f"{scratch}/first_tx"
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    for d in days:
        wallet.append_first_transactions(spark, sf_dir, path, d)
    assert wallet.append_first_transactions(spark, sf_dir, path, days[3]) == 0
    stored = spark.read.parquet(path)
    one_pass = wallet.first_transaction_users(spark, sf_dir).where("first_day <= DATE'2026-03-31'")
    cols = one_pass.columns
    assert stored.select(*cols).exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(stored.select(*cols)).count() == 0
