"""Bus lines: the daily report of every station."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import money_sum
from tessera.functions.time import between_days
from tessera.operators.relational import align_metrics, earliest_per_key

#: States of a trip: booked, finished and paid; anything else is cancelled.
RODE, FINISHED = (0, 1, 2), (1, 2)
ON_DUTY, DRIVING = 1, 1


def line_report(trips: DataFrame, stations: DataFrame, lines: DataFrame, drivers: DataFrame, day: dt.date) -> DataFrame:
    """Drivers, boardings, alightings and new riders of a day for every station of every line, zero where nothing happened.

    ``trips`` has id, city_id, line_id, start_station_id, end_station_id, user_id, status, price, and
    create_time and arrive_time in epoch seconds; ``stations`` has city_id, line_id, station_id and station_name;
    ``lines`` has city_id, line_id, line_name and start_station_id; ``drivers`` has id, line_id, serv_mode,
    serv_status and login_time.  Drivers who logged in that day count at the first station of their line.
    A new rider's first finished trip ever is on that day, and counts where it began.  line_trips,
    line_finished and line_value are those of the whole line.
    """
    keys = ["city_id", "line_id", "station_id"]
    today = trips.where(between_days("create_time", day, day))
    finished = F.col("status").isin(*FINISHED)
    riders = F.count_distinct(F.when(F.col("status").isin(*RODE), F.col("user_id")))
    at = lambda df, station: df.groupBy("city_id", "line_id", F.col(station).alias("station_id"))
    boarded = at(today, "start_station_id").agg(
        F.count("*").alias("trips"), F.count_if(finished).alias("finished_trips"), riders.alias("boardings"))
    left = at(today, "end_station_id").agg(riders.alias("alightings"))
    rides = trips.where(finished & (F.col("user_id") > 0)).select("user_id", "arrive_time", "id", "create_time", "city_id", "line_id", "start_station_id")
    new = at(earliest_per_key(rides, ["user_id"], ["arrive_time", "id"]).where(between_days("create_time", day, day)), "start_station_id").agg(
        F.count("*").alias("new_riders"))
    on_duty = F.col("serv_mode") == ON_DUTY
    crew = at(drivers.where(between_days("login_time", day, day)).join(lines, "line_id"), "start_station_id").agg(
        F.count("*").alias("drivers"), F.count_if(on_duty).alias("drivers_on_duty"), F.count_if(on_duty & (F.col("serv_status") == DRIVING)).alias("drivers_driving"))
    whole_line = today.groupBy("city_id", "line_id").agg(
        F.count("*").alias("line_trips"), F.count_if(finished).alias("line_finished"), money_sum(F.when(finished, F.col("price"))).alias("line_value"))
    report = (stations.join(lines.select("city_id", "line_id", "line_name"), ["city_id", "line_id"], "left")
              .join(align_metrics([boarded, left, new, crew], keys), keys, "left")
              .join(whole_line, ["city_id", "line_id"], "left"))
    names = [*keys, "line_name", "station_name"]
    return report.select(*names, *(F.coalesce(c, F.lit(0).cast(report.schema[c].dataType)).alias(c) for c in report.columns if c not in names))
