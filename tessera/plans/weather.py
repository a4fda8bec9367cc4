"""Weather during rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import bucket_seconds, parse_loose_timestamp
from tessera.operators.joins import join_time_bucket

#: How the weather feed names rain.
RAIN = ("Thundershower", "Light rain", "Rain", "Thunderstorm", "A shower")
READING_SECONDS = 600


def orders_in_rain(orders: DataFrame, cities: DataFrame, readings: DataFrame) -> DataFrame:
    """All ``orders`` with city_name, rain (what fell in their city in the ten minutes they were made) and in_rain.

    ``orders`` has city_id and create_time in epoch seconds; ``readings`` has city (a name in any
    case), run_time (UTC text) and weather.  The last rain of ten minutes counts, so repeated
    readings never repeat an order; orders without a city or a time are dry.
    """
    at = F.unix_seconds(parse_loose_timestamp("run_time"))
    rain = readings.where(F.col("weather").isin(*RAIN)).groupBy(F.lower("city").alias("_city"), bucket_seconds(at, READING_SECONDS).alias("_rain_time")).agg(
        F.max(F.struct(at.alias("at"), "weather"))["weather"].alias("rain"))
    placed = orders.join(cities.select("city_id", "city_name"), "city_id", "left")
    matched = join_time_bucket(placed, rain, "create_time", "_rain_time", READING_SECONDS, [F.lower("city_name") == F.col("_city")])
    return matched.drop("_city", "_rain_time").withColumn("in_rain", F.col("rain").isNotNull())
