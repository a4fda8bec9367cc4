"""Streaming escalation of consecutive alert breaches with per-series state.

Each series (a city) keeps its current streak in Spark's state store, so
the count carries across micro-batches and restarts from the checkpoint.
Within a batch a series' rows are ordered by bucket and the streak is a
vectorised run-length count; the series must arrive in bucket order across
batches, as a stream over closed buckets does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

OUTPUT_SCHEMA = "city_id bigint, bucket_ts timestamp, alert boolean, streak int, level int"
STATE_SCHEMA = "streak int"


def streak_levels(alerts: pd.Series, carried: int, threshold: int) -> tuple[pd.Series, pd.Series]:
    """Streak and level for an ordered series of alert flags, continuing a carried streak."""
    a = alerts.fillna(False).astype(bool).reset_index(drop=True)
    run = (~a).cumsum()
    streak = a.astype(int).groupby(run).cumsum()
    streak = streak + ((run == 0) & a).astype(int) * carried
    level = (a.astype(int) + (streak >= threshold).astype(int)).where(a, 0)
    return streak.astype("int32"), level.astype("int32")


def _escalate(threshold: int):
    def step(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(frames), ignore_index=True).sort_values("bucket_ts", kind="stable")
        carried = state.get[0] if state.exists else 0
        streak, level = streak_levels(pdf["alert"], carried, threshold)
        state.update((int(streak.iloc[-1]),))
        yield pd.DataFrame({"city_id": pdf["city_id"].to_numpy(), "bucket_ts": pdf["bucket_ts"].to_numpy(),
                            "alert": pdf["alert"].to_numpy(), "streak": streak.to_numpy(),
                            "level": level.to_numpy()})

    return step


def escalate_stream(alerts: DataFrame, threshold: int = 4) -> DataFrame:
    """Streaming DataFrame of (city_id, bucket_ts, alert, streak, level) from a stream of alert rows."""
    return alerts.groupBy("city_id").applyInPandasWithState(
        _escalate(threshold), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
