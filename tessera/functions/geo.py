"""Geospatial Column helpers: great-circle distance and point-in-polygon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dp = p2 - p1
    dl = F.radians(_col(lng2).cast("double") - _col(lng1).cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # least() would skip a NULL, so clamp with when() to keep missing coordinates NULL.
    return F.lit(2 * radius) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def point_in_ring(ring, lat, lng) -> Column:
    """True when a point lies inside a ring of ``struct<lat, lng>`` vertices.

    Even-odd rule with a half-open edge test: the ring is closed from the last
    vertex to the first, and an edge (a, b) counts when
    ``(a.lat > lat) != (b.lat > lat)`` and ``lng < a.lng + (lat - a.lat) *
    (b.lng - a.lng) / (b.lat - a.lat)``.  NULL or rings of fewer than three
    vertices contain nothing.  Evaluated as a native higher-order function,
    so it stays inside generated code.
    """
    r = _col(ring)
    y = _col(lat).cast("double")
    x = _col(lng).cast("double")
    n = F.size(r)

    def crosses(acc, i):
        a = F.element_at(r, i + 1)
        b = F.element_at(r, F.pmod(i + 1, n) + 1)
        straddles = (a["lat"] > y) != (b["lat"] > y)
        x_cross = a["lng"] + (y - a["lat"]) * F.try_divide(b["lng"] - a["lng"], b["lat"] - a["lat"])
        return F.when(straddles & (x < x_cross), ~acc).otherwise(acc)

    inside = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), crosses)
    return F.when(r.isNotNull() & (n >= 3), inside).otherwise(F.lit(False))


def grid_cell(value, cell_deg: float) -> Column:
    """Index of the grid cell of a coordinate for a cell size in degrees."""
    return F.floor(_col(value).cast("double") / cell_deg).cast("long")


def valid_point(lat, lng) -> Column:
    """Coordinates that are present and not the 0,0 placeholder."""
    la, ln = _col(lat), _col(lng)
    return la.isNotNull() & ln.isNotNull() & ~((la == 0) & (ln == 0))
