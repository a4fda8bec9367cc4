import pytest
from pyspark.sql import functions as F

from tessera.functions.geo import point_in_ring
from tessera.operators.geo import geofence_join
from tessera.plans import gps
from tessera.plans import gps_sql as q
from tests.compare import assert_same

CASES = [
    ("order_trajectory", gps.order_trajectory, q.ORDER_TRAJECTORY_SQL),
    ("event_locations", gps.event_locations, q.EVENT_LOCATIONS_SQL),
    ("location_kv_export", gps.location_kv_export, q.LOCATION_KV_EXPORT_SQL),
    ("frequent_places", gps.frequent_places, q.FREQUENT_PLACES_SQL),
    ("lost_devices", gps.lost_devices, q.LOST_DEVICES_SQL),
    ("geofence_assignment", gps.geofence_assignment, q.GEOFENCE_ASSIGNMENT_SQL),
    ("repeat_request_marks", gps.repeat_request_marks, q.REPEAT_REQUEST_MARKS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)


def _brute_inside(ring, y, x):
    inside = False
    n = len(ring)
    if n < 3:
        return False
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if (a[0] > y) != (b[0] > y) and x < a[1] + (y - a[0]) * (b[1] - a[1]) / (b[0] - a[0]):
            inside = not inside
    return inside


def test_geofence_join_equals_brute_force(spark):
    # A concave "L" fence, an overlapping square, a degenerate ring and a null ring.
    fences = [
        (1, [(0.0, 0.0), (0.0, 0.3), (0.1, 0.3), (0.1, 0.1), (0.3, 0.1), (0.3, 0.0)]),
        (2, [(0.05, 0.05), (0.05, 0.25), (0.25, 0.25), (0.25, 0.05)]),
        (3, [(0.0, 0.0), (0.2, 0.2)]),
        (4, None),
    ]
    fdf = spark.createDataFrame(fences, "area_id bigint, points array<struct<lat:double,lng:double>>")
    pts = [(i, 0.013 * (i % 23) + 0.0007, 0.017 * (i // 23) + 0.0003) for i in range(23 * 19)]
    pts.append((10_000, 0.0, 0.0))
    pdf = spark.createDataFrame(pts, "pid bigint, lat double, lng double")
    got = {(r.pid, r.area_id) for r in geofence_join(pdf, fdf, "lat", "lng", "points", cell_deg=0.05).collect()}
    want = set()
    for pid, y, x in pts:
        if y == 0 and x == 0:
            continue
        for aid, ring in fences:
            if ring and _brute_inside(ring, y, x):
                want.add((pid, aid))
    assert got == want
    assert any(a == 1 for _, a in got) and any(a == 2 for _, a in got)


def test_point_in_ring_concave_notch(spark):
    ring = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (1.0, 1.0)]
    df = spark.createDataFrame([(ring,)], "r array<struct<lat:double,lng:double>>")
    row = df.select(point_in_ring(F.col("r"), F.lit(1.5), F.lit(1.0)).alias("notch"),
                    point_in_ring(F.col("r"), F.lit(0.5), F.lit(1.0)).alias("body")).first()
    assert row.body is True
    assert row.notch is _brute_inside(ring, 1.5, 1.0)
