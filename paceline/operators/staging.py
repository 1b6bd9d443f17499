"""Stage raw activity rows: types, names, units and calendar fields.

One output row per raw row; nothing is filtered or deduplicated here, so
repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.schemas import RAW_COLUMNS
from paceline.functions import (
    exact, iso_weekday, monday, month_start, parse_activity_datetime, r2, ratio,
    sunday_zero_weekday,
)

#: Activity types counted as strength work.
STRENGTH_TYPES = ["Weight Training", "Workout"]


def _whole(c: str):
    """Seconds and effort: a double rounded half to even, as an integer."""
    return F.bround(F.col(c), 0).cast("int")


def stage_activities(raw: DataFrame) -> DataFrame:
    """Type, rename and enrich every raw row (54 columns plus ``athlete_id``).

    Columns the raw table does not define (such as a row identity) pass
    through unchanged after ``athlete_id``.
    """
    ts = parse_activity_datetime("activity_date")
    extras = [c for c in raw.columns if c not in RAW_COLUMNS]
    renamed = raw.select(
        F.col("activity_id").cast("long").alias("activity_id"),
        ts.alias("activity_datetime"),
        F.col("activity_name"),
        F.col("activity_type"),
        F.col("activity_description"),
        F.col("distance_km"),
        F.col("distance_m"),
        _whole("elapsed_time").alias("elapsed_time_seconds"),
        _whole("moving_time").alias("moving_time_seconds"),
        F.col("elevation_gain").alias("elevation_gain_m"),
        F.col("elevation_loss").alias("elevation_loss_m"),
        F.col("elevation_low").alias("elevation_low_m"),
        F.col("elevation_high").alias("elevation_high_m"),
        F.col("average_speed").alias("average_speed_mps"),
        (F.col("average_speed") * 3.6).alias("average_speed_kmh"),
        F.col("max_speed").alias("max_speed_mps"),
        (F.col("max_speed") * 3.6).alias("max_speed_kmh"),
        F.col("average_heart_rate"),
        F.col("max_heart_rate"),
        _whole("relative_effort").alias("relative_effort"),
        F.col("calories"),
        F.col("activity_gear"),
        F.col("filename").alias("source_filename"),
        F.col("commute").alias("is_commute"),
        (F.col("flagged") == 1).alias("is_flagged"),
        (F.col("from_upload") == 1).alias("is_from_upload"),
        F.col("average_grade"),
        F.col("max_grade"),
        F.col("grade_adjusted_distance").alias("grade_adjusted_distance_m"),
        F.col("average_grade_adjusted_pace"),
        F.col("average_elapsed_speed").alias("average_elapsed_speed_mps"),
        (F.col("average_elapsed_speed") * 3.6).alias("average_elapsed_speed_kmh"),
        F.col("dirt_distance").alias("dirt_distance_m"),
        F.col("total_steps"),
        F.col("carbon_saved"),
        F.col("competition"),
        F.col("long_run"),
        F.col("athlete_id"),
        *extras,
    )
    day = F.to_date("activity_datetime")
    km = F.col("distance_km")
    positive = km > 0
    return renamed.select(
        *[c for c in renamed.columns if c != "athlete_id" and c not in extras],
        day.alias("activity_date"),
        monday(day).alias("activity_week"),
        month_start(day).alias("activity_month"),
        F.year(day).alias("activity_year"),
        F.month(day).alias("activity_month_number"),
        sunday_zero_weekday(day).alias("activity_day_of_week_number"),
        F.rpad(F.date_format(day, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(day, "MMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        iso_weekday(day).isin(6, 7).alias("is_weekend"),
        F.when(positive, r2(ratio(F.col("moving_time_seconds"), exact(km) * 60)))
         .alias("pace_min_per_km"),
        (F.col("moving_time_seconds") / F.lit(3600)).alias("moving_time_hours"),
        (F.col("elapsed_time_seconds") / F.lit(3600)).alias("elapsed_time_hours"),
        F.when(positive, r2(ratio(exact("elevation_gain_m"), exact(km))))
         .alias("elevation_gain_per_km"),
        (F.col("activity_type") == "Run").alias("is_run"),
        (F.col("activity_type") == "Walk").alias("is_walk"),
        F.col("activity_type").isin(*STRENGTH_TYPES).alias("is_strength"),
        F.col("athlete_id"),
        *extras,
    )
