"""Builders of small raw tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import RAW_COLUMNS, RAW_SCHEMA

#: The golden case: (id, date text, type, km, moving s, gain m, avg hr, effort, calories, gear).
GOLDEN = [
    (1, "Dec 23, 2024, 7:00:00 AM", "Run", 5.0, 1500.0, 50.0, 150.0, 10.0, 300.0, "A"),
    (2, "Dec 29, 2024, 12:00:00 AM", "Run", 10.0, 3600.0, 100.0, 160.0, 41.0, 700.0, "A"),
    (3, "Dec 30, 2024, 12:30:00 PM", "Run", 8.0, 2640.0, None, None, None, None, None),
    (4, "Dec 30, 2024, 6:00:00 PM", "Walk", 3.0, 2160.0, 10.0, 100.0, 5.0, 150.0, None),
    (5, "Jan 8, 2025, 6:00:00 PM", "Weight Training", 0.0, 1800.0, 0.0, 120.0, 20.0, 200.0, None),
    (6, "Jan 14, 2025, 7:00:00 AM", "Run", 0.0, 1200.0, 0.0, 140.0, 151.0, 250.0, "B"),
    (7, "Mar 3, 2025, 7:00:00 AM", "Run", 12.0, 3600.0, 240.0, 155.0, 90.0, 800.0, "B"),
]


def raw_row(activity_id, date_text, activity_type, km=None, moving=None, gain=None, hr=None,
            effort=None, calories=None, gear=None, athlete_id=1, **extra) -> dict:
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(activity_id=activity_id, activity_date=date_text, activity_type=activity_type,
               activity_name=f"Activity {activity_id}",
               distance_km=km, distance_m=None if km is None else km * 1000,
               moving_time=moving, elapsed_time=None if moving is None else moving + 60,
               elevation_gain=gain, average_heart_rate=hr,
               max_heart_rate=None if hr is None else hr + 15, relative_effort=effort,
               calories=calories, activity_gear=gear, flagged=0.0, from_upload=0.0,
               athlete_id=athlete_id)
    row.update(extra)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def golden_raw(spark: SparkSession, athlete_id: int = 1) -> DataFrame:
    return raw_frame(spark, [raw_row(*g, athlete_id=athlete_id) for g in GOLDEN])
