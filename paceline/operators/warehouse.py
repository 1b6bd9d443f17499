"""Fact table, per-athlete calendar and the incremental fact merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions import (
    date_key, iso_weekday, monday, month_short, month_start, padded_day_name, padded_month_name,
)

#: Fact columns in table order (the staged column of the same name, except
#: the integer date key).
FACT_COLUMNS = [
    "activity_id", "activity_date_key", "activity_date", "activity_datetime", "activity_name",
    "activity_type", "activity_description", "distance_km", "distance_m",
    "elapsed_time_seconds", "moving_time_seconds", "moving_time_hours", "elapsed_time_hours",
    "pace_min_per_km", "average_speed_kmh", "average_speed_mps", "max_speed_kmh",
    "max_speed_mps", "elevation_gain_m", "elevation_loss_m", "elevation_gain_per_km",
    "average_heart_rate", "max_heart_rate", "relative_effort", "calories", "activity_gear",
    "source_filename", "is_run", "is_walk", "is_strength", "is_commute", "is_flagged",
    "is_from_upload", "athlete_id",
]

#: Cutoff of the incremental merge: rows dated after the athlete's latest
#: fact date minus this many days are merged.
LOOKBACK_DAYS = 3


def activity_fact(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Full-refresh fact: one row per staged row with an integer date key.

    ``keep`` names extra staged columns to carry after the fact columns.
    """
    return stg.withColumn("activity_date_key", date_key("activity_date")).select(*FACT_COLUMNS, *keep)


def _spans(stg: DataFrame) -> DataFrame:
    """The date bounds, dealt out by athlete over all shuffle partitions.

    One small row per athlete becomes thousands of calendar rows.  By size alone adaptive execution would
    leave the bounds of all athletes to one task; it keeps a number of partitions that is asked for.  The bounds
    of each year come first, since Spark drops a repartition that a grouping by athlete has made already.
    What is counted per athlete and day afterwards needs no shuffle of the days.
    """
    years = stg.where(F.col("activity_date").isNotNull()).groupBy("athlete_id", F.year("activity_date").alias("year")).agg(
        F.min("activity_date").alias("first_date"), F.max("activity_date").alias("last_date"))
    return years.repartition(int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions")), "athlete_id").groupBy("athlete_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def calendar_days(stg: DataFrame) -> DataFrame:
    """(athlete_id, date_day) for every day between an athlete's first and last activity."""
    return _spans(stg).select(
        "athlete_id",
        F.explode(F.sequence("first_date", "last_date")).alias("date_day"))


def calendar_weeks(stg: DataFrame) -> DataFrame:
    """(athlete_id, week_start_date): the distinct Mondays of each athlete's calendar days."""
    return _spans(stg).select(
        "athlete_id",
        F.explode(F.sequence(monday("first_date"), monday("last_date"),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_start_date"))


def calendar_months(stg: DataFrame) -> DataFrame:
    """(athlete_id, month_start_date): the distinct months of each athlete's calendar days."""
    return _spans(stg).select(
        "athlete_id",
        F.explode(F.sequence(month_start("first_date"), month_start("last_date"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month_start_date"))


def date_dimension(stg: DataFrame) -> DataFrame:
    """Per-athlete daily calendar with keys and labels for every day."""
    d = F.col("date_day")
    return calendar_days(stg).select(
        "athlete_id",
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        padded_month_name(d).alias("month_name"),
        month_short(d).alias("month_short"),
        F.weekofyear(d).alias("week_number"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_weekday(d).alias("day_of_week_number"),
        padded_day_name(d).alias("day_name"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
        F.concat_ws(" ", month_short(d), F.lpad(F.year(d).cast("string"), 4, "0")).alias("month_year"),
    )


def merge_cutoffs(target: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per athlete, the latest fact date minus the lookback; one row per dated athlete."""
    return (target.where(F.col("activity_date").isNotNull())
            .groupBy("athlete_id")
            .agg(F.date_sub(F.max("activity_date"), lookback_days).alias("cutoff_date")))


def merge_delta(target: DataFrame, source: DataFrame,
                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Source rows the merge considers: after the athlete's cutoff, or all rows of
    athletes without a dated fact row."""
    return after_cutoffs(source, merge_cutoffs(target, lookback_days), F.col("activity_date"))


def after_cutoffs(rows: DataFrame, cutoffs: DataFrame, day: Column) -> DataFrame:
    """Rows dated after their athlete's cutoff, and all rows of athletes without one."""
    keep = F.col("cutoff_date").isNull() | (day > F.col("cutoff_date"))
    return rows.join(cutoffs, "athlete_id", "left").where(keep).select(*rows.columns)


def split_delta(delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats; return (accepted rows, quarantined rows).

    An id that appears in the delta with differing content is quarantined
    whole, so its fact rows stay as they are.
    """
    distinct_rows = delta.dropDuplicates()
    conflicting = (distinct_rows.groupBy("activity_id").count()
                   .where(F.col("count") > 1).select("activity_id"))
    accepted = distinct_rows.join(conflicting, "activity_id", "left_anti")
    quarantined = distinct_rows.join(conflicting, "activity_id", "left_semi")
    return accepted.select(*delta.columns), quarantined.select(*delta.columns)


def merge_fact(target: DataFrame | None, source: DataFrame,
               lookback_days: int = LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame]:
    """Upsert source fact rows into the target fact by activity id.

    Returns (merged fact, quarantined delta rows).  ``target=None`` is a full
    load.  Nothing is deleted: target rows whose id is not in the accepted
    delta stay unchanged, repeats included.
    """
    source = source.select(*FACT_COLUMNS)
    if target is None:
        return source, source.limit(0)
    return apply_delta(target, merge_delta(target, source, lookback_days))


def apply_delta(target: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The target with the rows of ``delta`` in place of those with their ids, and the delta rows put aside."""
    target = target.select(*FACT_COLUMNS)
    accepted, quarantined = split_delta(delta)
    kept = target.join(accepted.select("activity_id"), "activity_id", "left_anti")
    merged = kept.select(*FACT_COLUMNS).unionByName(accepted)
    return merged, quarantined


def write_fact(fact: DataFrame, location: str, mode: str = "overwrite") -> None:
    """Store the fact as Parquet partitioned by activity month, so date filters prune files.

    Rows are dealt out by month; adaptive execution splits large months over several
    tasks and joins small ones.  Every row is computed once: ranges would need a first pass
    over all rows to find their bounds.
    """
    (fact.withColumn("activity_month", month_start("activity_date")).hint("rebalance", F.col("activity_month"))
     .write.mode(mode).partitionBy("activity_month").parquet(location))


def read_fact(spark, location: str) -> DataFrame:
    """Read a stored fact back in table column order."""
    return spark.read.parquet(location).select(*FACT_COLUMNS)
