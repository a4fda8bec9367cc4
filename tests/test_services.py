"""Food, bus, asset, weather and vintage jobs on small made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from tessera.plans import assets, food, loans, transit, weather

DAY = dt.date(2026, 3, 10)
NOON = 1773144000  # 2026-03-10 12:00 UTC
DAYS = 86400


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_merchants_are_judged_by_seven_days_and_counted_over_thirty(spark):
    orders = [
        (1, 7, 8, NOON, NOON + 59, NOON + 91 * 60), (1, 7, 8, NOON, NOON + 59, NOON + 91 * 60),  # slow: minute 0 to minute 91, and a copy
        (2, 7, 8, NOON, NOON, NOON + 90 * 60 + 59), (3, 7, -2, NOON - 6 * DAYS, NOON, None), (4, 7, -2, NOON, NOON, None),
        (5, 7, 8, NOON - 7 * DAYS, NOON - 7 * DAYS, NOON), (6, 7, 8, NOON - 30 * DAYS, NOON, NOON), (7, 8, 8, NOON - 8 * DAYS, NOON, NOON),
        (8, None, 8, NOON, NOON, NOON), (9, 9, None, NOON, None, None), (10, 7, 8, NOON + DAYS, NOON, NOON)]
    log = [(3, "12:01 Merchant cancelling order"), (3, "Merchant cancelling order"), (4, "Customer cancelling order"), (4, None), (None, "Merchant cancelling order")]
    reviews = [(1, 5), (2, 2), (2, 1), (5, 1), (4, 1), (None, 1)]
    out = food.merchant_scorecard(
        spark.createDataFrame(orders, "order_id long, shop_id long, order_status int, created_at long, paid_at long, completed_at long"),
        spark.createDataFrame(log, "order_id long, log string"), spark.createDataFrame(reviews, "order_id long, delivery_score int"), DAY)
    assert out.columns == ["shop_id", "orders_7d", "merchant_cancellations_7d", "low_scores_7d", "slow_deliveries_7d", "completed_30d"]
    assert rows(out, "shop_id") == [(7, 4, 1, 1, 1, 3), (9, 1, 0, 0, 0, 0)]


def test_stations_report_riders_drivers_and_their_line(spark):
    d = Decimal
    trips = [
        (1, 1, 10, 1, 2, 100, 2, d(5), NOON, NOON + 60), (2, 1, 10, 1, 2, 100, 2, d(5), NOON + 99, NOON + 200),  # one rider, twice
        (3, 1, 10, 2, 1, 200, 1, d(7), NOON, NOON + 50), (4, 1, 10, 1, 2, 300, 3, d(9), NOON, 0),  # the second was cancelled
        (5, 1, 10, 1, 1, 200, 2, d(5), NOON - 2 * DAYS, NOON - 2 * DAYS), (6, 1, 10, 2, 1, None, 0, None, NOON, 0)]
    crew = [(1, 10, 1, 1, NOON), (2, 10, 1, 0, NOON), (3, 10, 0, 0, NOON), (4, 10, 1, 1, NOON - DAYS), (5, None, 1, 1, NOON)]
    out = transit.line_report(
        spark.createDataFrame(trips, "id long, city_id long, line_id long, start_station_id long, end_station_id long, user_id long, status int, price decimal(10,2), create_time long, arrive_time long"),
        spark.createDataFrame([(1, 10, 1, "A"), (1, 10, 2, "B"), (1, None, 3, "C")], "city_id long, line_id long, station_id long, station_name string"),
        spark.createDataFrame([(1, 10, "Ring", 1)], "city_id long, line_id long, line_name string, start_station_id long"),
        spark.createDataFrame(crew, "id long, line_id long, serv_mode int, serv_status int, login_time long"), DAY)
    got = {r.station_id: r.asDict() for r in out.collect()}
    pick = lambda k, *names: tuple(got[k][n] for n in names)
    assert pick(1, "trips", "finished_trips", "boardings", "alightings", "new_riders") == (3, 2, 1, 1, 1)
    assert pick(2, "trips", "finished_trips", "boardings", "alightings", "new_riders") == (2, 1, 1, 1, 0)
    assert pick(1, "drivers", "drivers_on_duty", "drivers_driving") == (3, 2, 1) and pick(2, "drivers", "drivers_on_duty") == (0, 0)
    assert pick(2, "line_name", "line_trips", "line_finished", "line_value") == ("Ring", 5, 3, d(17))
    assert pick(3, "line_name", "trips", "line_trips", "line_value") == (None, 0, 0, 0)


def test_the_newest_state_of_an_asset_counts(spark):
    items = [("a", 1, 5, 1, 0, 1), ("a", 1, 5, 6, 0, 2), ("b", 1, 5, 5, 2, 1), ("c", 1, 5, 51, 1, 1), ("d", 1, 5, 99, 0, 1), ("e", 2, None, None, None, 1)]
    out = assets.asset_inventory(
        spark.createDataFrame(items, "sn string, property_id long, ware_id long, status int, retrieved_num int, update_time long"),
        spark.createDataFrame([(1, "helmet")], "property_id long, property_name string"), spark.createDataFrame([(5, "North")], "ware_id long, ware_name string"))
    assert rows(out, "property_id", "is_retrieved") == [
        (1, "helmet", 5, "North", False, 1, 0, 1, 0), (1, "helmet", 5, "North", True, 2, 1, 0, 1), (2, None, None, None, False, 1, 0, 0, 0)]


def test_rain_of_the_same_ten_minutes_marks_an_order_once(spark):
    orders = [(1, 1, NOON + 599), (2, 1, NOON + 600), (3, 2, NOON), (4, None, NOON), (5, 1, None)]
    readings = [("LAGOS", "2026-03-10 12:00:00", "Rain"), ("lagos", "2026-03-10 12:09:00", "Light rain"), ("Lagos", "2026-03-10 12:10:00", "Sunny"), ("Lagos", None, "Rain"), (None, "2026-03-10 12:00:00", "Rain")]
    out = weather.orders_in_rain(
        spark.createDataFrame(orders, "order_id long, city_id long, create_time long"), spark.createDataFrame([(1, "Lagos"), (2, "Kano")], "city_id long, city_name string"),
        spark.createDataFrame(readings, "city string, run_time string, weather string"))
    assert rows(out.select("order_id", "city_name", "rain", "in_rain"), "order_id") == [
        (1, "Lagos", "Light rain", True), (2, "Lagos", None, False), (3, "Kano", None, False), (4, None, None, False), (5, "Lagos", None, False)]


def test_vintages_add_up_by_week_and_month(spark):
    names = ["matured_loans", *(f"overdue_{n}" for n in loans.OVERDUE_THRESHOLDS), "first_matured", *(f"first_overdue_{n}" for n in loans.OVERDUE_THRESHOLDS)]
    day = lambda d, loans_, late: (dt.date.fromisoformat(d), loans_, late, *[0] * 5, 0, *[0] * 6)
    daily = spark.createDataFrame([day("2026-02-28", 3, 1), day("2026-03-01", 5, 2), day("2026-03-02", 2, 0)], "loan_day date, " + ", ".join(f"{n} long" for n in names))
    out = loans.vintages_by_period(daily).select("period", "period_start", "matured_loans", "overdue_0", "share_0", "first_share_0")
    assert rows(out, "period", "period_start") == [
        ("month", dt.date(2026, 2, 1), 3, 1, "33.33%", "0.00%"), ("month", dt.date(2026, 3, 1), 7, 2, "28.57%", "0.00%"),
        ("week", dt.date(2026, 2, 23), 8, 3, "37.50%", "0.00%"), ("week", dt.date(2026, 3, 2), 2, 0, "0.00%", "0.00%")]
