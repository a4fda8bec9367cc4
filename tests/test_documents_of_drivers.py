"""Driver, wallet user, application and trade jobs on small made-up rows, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tessera.plans import accounts, drivers, loans

DAY = dt.date(2026, 3, 10)
NOON = 1773144000  # 2026-03-10 12:00 UTC
FILES = """driver_id long, duty array<struct<log_id:long,serv_mode:int,create_time:long>>,
loans array<struct<loan_id:long,repayment_type:int,amount:decimal(10,2),numbers:int,repaid_numbers:int,start_date:date>>,
payouts array<struct<payout_id:long,record_days:string,status:int,created_at:long>>,
day_records array<struct<dt:string,amount_reward:decimal(10,2)>>,
adjustments array<struct<adjustment_id:long,amount_reason:int,amount:decimal(10,2),created_at:long>>,
shared_trips array<struct<trip_id:long,city_id:long,pax_num:int,status:int,create_time:long,order_ids:array<long>>>,
call_uploads array<struct<record_id:long,upload_time:long,contacts:string>>"""
SUBJECTS = ["duty", "loans", "payouts", "day_records", "adjustments", "shared_trips", "call_uploads"]


@pytest.fixture
def files(spark):
    def make(**subjects):
        return spark.createDataFrame([(1, *(subjects.get(s) for s in SUBJECTS)), (2, *(None for _ in SUBJECTS))], FILES)
    return make


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_duty_ends_at_the_next_off_record_or_the_end_of_the_day(files):
    duty = [(4, 1, NOON + 3600), (1, 1, NOON), (1, 1, NOON), (2, 1, NOON + 10), (3, 0, NOON + 60), (5, None, NOON + 3700)]
    assert rows(drivers.duty_spans(files(duty=duty)).select("start_ts", "secs"), "start_ts") == [(NOON, 60), (NOON + 3600, 39600)]


def test_a_negative_balance_is_taken_once_from_the_newest_loan(spark, files):
    d = Decimal
    plans = [(1, 0, d(100), 90, 10, DAY), (2, 0, d(50), 90, 4, DAY + dt.timedelta(1)), (3, 0, d(0), 9, 1, DAY), (4, 7, d(9), 9, 9, DAY)]
    paid = spark.createDataFrame([(1, 5, d(40)), (1, 9, d(-350)), (1, 10, None)], "driver_id long, modify_time long, balance decimal(10,2)")
    out = drivers.repayments(files(loans=plans), paid).select("loan_id", "due", "repaid", "instalments_covered", "overdue_days")
    assert rows(out, "loan_id") == [(1, d(1000), d(850), 8, 2), (2, d(200), d(0), 0, 4), (3, d(0), d(0), None, None)]


def test_a_day_in_two_payouts_counts_once(files):
    d = Decimal
    out = drivers.payout_days(files(
        payouts=[(1, "2026-03-10, 2026-03-11,", 1, 0), (1, "2026-03-10, 2026-03-11,", 1, 0), (2, "2026-03-10", 1, 0), (3, "2026-03-12", 0, 0), (4, None, 1, 0)],
        day_records=[("2026-03-10", d(7)), ("2026-03-10", d(7)), ("2026-03-11", None)],
        adjustments=[(1, 4, d(-2), NOON), (1, 4, d(-2), NOON), (2, 6, d(3), NOON), (3, 14, d(50), NOON)]))
    assert rows(out, "day") == [(1, DAY, 2, d(7), d(-2), d(3)), (1, DAY + dt.timedelta(1), 1, d(0), d(0), d(0))]


def test_overlapping_uploads_do_not_repeat_calls(files):
    call = lambda phone, at, secs: {"name": "x", "phone": phone, "call_time": at, "duration": secs}
    first = [call("+234 803 123 4567", NOON, 5), call("08031234567", NOON + 9, 0), call("08030000000", NOON, 60)]
    uploads = [(1, 0, json.dumps(first)), (2, 0, json.dumps(first[:1] + [call("08030000001", NOON - 86400 * 15, 9)])), (3, 0, "[]"), (4, 0, None), (5, 0, '[{"name": "x", "pho')]
    out = drivers.most_called(files(call_uploads=uploads), DAY).select("phone", "calls", "answered", "talk_secs", "rank_no")
    assert rows(out, "rank_no") == [("08031234567", 2, 1, 5, 1), ("08030000000", 1, 1, 60, 2)]


def test_orders_of_shared_trips(files):
    out = drivers.trip_orders(files(shared_trips=[(1, 5, 2, 5, 0, [8, 9, 8]), (1, 5, 2, 5, 0, [8, 9, 8]), (2, None, 1, 6, 0, [7]), (3, 5, 1, 6, 0, [])]))
    assert rows(out.select("order_id", "trip_id", "trip_orders", "is_pooled"), "order_id") == [(7, 2, 1, False), (8, 1, 2, True), (9, 1, 2, True)]


def test_balances_and_card_issuers_use_the_newest_version(spark):
    key = b"0123456789abcdef"
    card = lambda number: spark.sql(f"SELECT hex(aes_encrypt('{number}', '{key.decode()}', 'ECB')) c").first().c
    at = dt.datetime(2026, 3, 10)
    cards = [(1, card("5399831111111111"), "SUCCESS", 70), (1, card("5399831111111111"), "SUCCESS", 70), (2, card("5399832222222222").lower(), "FAIL", 9), (3, "AB1", "SUCCESS", 5), (4, None, "FAIL", 5)]
    new = (1, "agent", at, [(1, "CASHACCOUNT", 100), (2, "BONUSACCOUNT", None)], [(1, 1001, 30), (1, 1001, 30), (2, 1003, 1)], cards)
    users = spark.createDataFrame([new, new, (1, "customer", at - dt.timedelta(1), *new[3:]), (2, "customer", at, [(3, "CASHACCOUNT", 5)], None, None)],
                                  "user_id long, role string, update_time timestamp, accounts array<struct<account_id:long,account_type:string,balance:long>>, "
                                  "savings array<struct<record_id:long,order_type:int,amount:long>>, "
                                  "card_payments array<struct<transaction_id:long,bank_card_no:string,transaction_status:string,amount:long>>")
    found = {(r["item"], r["role"]): (r["users"], r["entries"], r["amount"]) for r in accounts.balances(users).collect()}
    assert found == {("CASHACCOUNT", "agent"): (1, 1, 100), ("CASHACCOUNT", "customer"): (1, 1, 5), ("CASHACCOUNT", "all"): (2, 2, 105),
                     ("BONUSACCOUNT", "agent"): (1, 1, 0), ("BONUSACCOUNT", "all"): (1, 1, 0), ("SUBSCRIPTION", "agent"): (1, 1, 30), ("SUBSCRIPTION", "all"): (1, 1, 30)}
    assert rows(accounts.card_prefixes(users, key), "issuer_prefix") == [(None, 1, 2, 1, 5), ("539983", 1, 2, 1, 70)]


def test_tags_of_all_log_rows_of_an_order_count(spark):
    log = spark.createDataFrame([(1, ["T102"]), (1, ["T412", "T102"]), (2, ["a", "b"]), (2, []), (3, None)], "order_id long, tag_ids array<string>")
    assert rows(accounts.order_tags(log), "order_id") == [(1, ["T102", "T412"]), (2, ["a", "b"]), (3, [])]


def test_goods_per_retailer_and_supplier(spark):
    day = dt.datetime(2026, 3, 10)
    orders = spark.createDataFrame([(1, 7, "F"), (2, 7, "O")], "o_orderkey long, o_custkey long, o_orderstatus string")
    lines = spark.createDataFrame([(1, 3, 5.0, "R", "F", day), (1, 4, 2.0, "N", "O", day), (2, 3, 1.0, "N", "F", day + dt.timedelta(1))],
                                  "l_orderkey long, l_suppkey long, l_quantity double, l_returnflag string, l_linestatus string, l_shipdate timestamp")
    # ordered, paid, shipped, received, refunded
    assert rows(accounts.goods_by_party(orders, lines, DAY), "party_role", "party_id") == [
        ("retailer", 7, 8, 7, 7, 5, 5), ("supplier", 3, 6, 5, 5, 5, 5), ("supplier", 4, 2, 2, 2, 0, 0)]


def test_application_steps_span_repeated_audits(spark):
    at = lambda minutes: dt.datetime(2026, 3, 10, 8) + dt.timedelta(minutes=minutes)
    lent = (1, 6, 81, at(0), at(100), [(1, at(1), at(5)), (1, at(6), at(11)), (2, at(20), at(40))])
    out = loans.application_steps(spark.createDataFrame([lent, lent, (2, 6, 12, at(0), None, [(1, at(0), None)]), (3, 6, 10, at(0), None, None)],
                                  "application_id long, terms int, order_status int, create_time timestamp, loan_time timestamp, audits array<struct<audit_type:int,create_time:timestamp,update_time:timestamp>>"))
    assert rows(out.drop("entry_day"), "terms") == [(6, 3, 1, 1, 1, 10.0, 20.0, 60.0)]
