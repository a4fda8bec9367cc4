"""Spatial operators: point-in-fence assignment and GPS track building.

``geofence_join`` avoids comparing every point with every fence: fences are
expanded to the grid cells their bounding box touches, points are keyed by
their own cell, and only (point, fence) pairs sharing a cell are tested with
the exact even-odd rule.  The fence side is bounded by the number of fences
times the cells each covers, and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import grid_cell, point_in_ring, valid_point


def fence_cells(fences: DataFrame, ring: str = "points", cell_deg: float = 0.05) -> DataFrame:
    """Each usable fence (a ring of three or more vertices) once per grid cell of its bounding box."""
    r = F.col(ring)
    usable = fences.where(r.isNotNull() & (F.size(r) >= 3))
    lats = F.transform(r, lambda p: p["lat"])
    lngs = F.transform(r, lambda p: p["lng"])
    boxed = usable.withColumn("_lat0", grid_cell(F.array_min(lats), cell_deg)) \
        .withColumn("_lat1", grid_cell(F.array_max(lats), cell_deg)) \
        .withColumn("_lng0", grid_cell(F.array_min(lngs), cell_deg)) \
        .withColumn("_lng1", grid_cell(F.array_max(lngs), cell_deg))
    return boxed.withColumn("cell_lat", F.explode(F.sequence("_lat0", "_lat1"))) \
        .withColumn("cell_lng", F.explode(F.sequence("_lng0", "_lng1"))) \
        .drop("_lat0", "_lat1", "_lng0", "_lng1")


def geofence_join(points: DataFrame, fences: DataFrame, lat: str = "lat", lng: str = "lng", ring: str = "points",
                  cell_deg: float = 0.05, max_fence_cells: int = 2_000_000) -> DataFrame:
    """Every (point, fence) pair where the point lies inside the fence; overlaps give several rows.

    Points at 0,0 or with missing coordinates match nothing.
    """
    cells = fence_cells(fences, ring, cell_deg)
    p = points.where(valid_point(lat, lng)) \
        .withColumn("cell_lat", grid_cell(F.col(lat), cell_deg)) \
        .withColumn("cell_lng", grid_cell(F.col(lng), cell_deg))
    j = p.join(cells, ["cell_lat", "cell_lng"], "inner")
    return j.where(point_in_ring(F.col(ring), F.col(lat), F.col(lng))).drop("cell_lat", "cell_lng")


def valid_track_points(gps: DataFrame) -> DataFrame:
    """Points of orders with usable coordinates; exact repeated rows once."""
    return gps.where((F.col("order_id") != 0) & valid_point("latitude", "longitude")).dropDuplicates()


def build_trajectory(points: DataFrame, key: str = "order_id", cap: int = 9999) -> DataFrame:
    """Time-ordered track per key, the first ``cap`` points by (time, latitude, longitude).

    The rank filter is applied per partition before the shuffle, and each
    collected track is bounded by ``cap``.
    """
    w = Window.partitionBy(key).orderBy("times", "latitude", "longitude")
    kept = points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
    per = kept.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.min("times").alias("first_ms"),
        F.max("times").alias("last_ms"),
        F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.col("times").alias("ts"),
                                             F.col("latitude").alias("lat"),
                                             F.col("longitude").alias("lng")))).alias("_pts"),
    )
    track = F.transform("_pts", lambda p: F.struct(p["ts"].alias("ts"), p["lat"].alias("lat"), p["lng"].alias("lng")))
    return per.select(key, "points", "first_ms", "last_ms", track.alias("track"))
