"""Whole warehouse builds and the scheduled refresh.

``build_warehouse`` stages the raw table, stores the fact (partitioned by
activity month) and the calendar, publishes every model as a named SQL
view and runs the declared data checks, reporting failures rather than
stopping.  Reports are views over the *stored* fact, so every report read
after a build scans Parquet with pruned columns and month partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import checks, patterns, profiles, reports, staging, trends, warehouse

#: Reports published after a build: name -> function of (fact).
FACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "run_kpis": reports.run_kpis,
    "club_run_kpis": reports.club_run_kpis,
    "kpis_by_activity_type": reports.kpis_by_activity_type,
    "monthly_kpis": reports.monthly_kpis,
    "activity_mix": reports.activity_mix,
    "monthly_summary": reports.monthly_summary,
    "shoe_usage": reports.shoe_usage,
    "run_progression": reports.run_progression,
    "weekly_training": reports.weekly_training,
    "weekly_activity": reports.weekly_activity,
    "monthly_activity": reports.monthly_activity,
    "weekly_analysis": reports.weekly_analysis,
    "weekly_activity_dashboard": lambda f: reports.weekly_activity_dashboard(reports.weekly_activity(f)),
    "monthly_activity_dashboard": lambda f: reports.monthly_activity_dashboard(reports.monthly_activity(f)),
    "activity_heatmap": reports.activity_heatmap,
    "monthly_heatmap": lambda f: reports.monthly_heatmap(reports.activity_heatmap(f)),
    "monthly_active_athletes": trends.monthly_active_athletes,
    "year_to_date_distance": trends.year_to_date_distance,
    "acute_chronic_load": trends.acute_chronic_load,
    "personal_records": trends.personal_records,
    "start_time_punchcard": trends.start_time_punchcard,
    "distance_histogram": trends.distance_histogram,
    "commute_summary": trends.commute_summary,
    "cohort_retention": trends.cohort_retention,
    "inactive_athletes": trends.inactive_athletes,
    "activity_rollup": trends.activity_rollup,
    "year_over_year_monthly": trends.year_over_year_monthly,
    "race_time_predictions": trends.race_time_predictions,
    "best_weeks": trends.best_weeks,
    "monthly_distance_leaderboard": trends.monthly_distance_leaderboard,
    "athlete_distance_percentiles": trends.athlete_distance_percentiles,
    "fitness_fatigue_form": trends.fitness_fatigue_form,
    "training_monotony_strain": trends.training_monotony_strain,
    "weekly_ramp_flags": trends.weekly_ramp_flags,
    "pace_trend_slope": trends.pace_trend_slope,
    "activity_streaks": patterns.activity_streaks,
    "weekly_run_streaks": patterns.weekly_run_streaks,
    "activity_sessions": patterns.activity_sessions,
    "gear_mileage_milestones": patterns.gear_mileage_milestones,
    "overlapping_activities": patterns.overlapping_activities,
    "duplicate_uploads": patterns.duplicate_uploads,
    "eddington_number": profiles.eddington_number,
    "year_in_review": profiles.year_in_review,
    "heart_rate_zone_time": profiles.heart_rate_zone_time,
    "approx_monthly_active_athletes": trends.approx_monthly_active_athletes,
    "approx_pace_quantiles": trends.approx_pace_quantiles,
}

#: Published reports that are made from another one: name -> (that report, function of it).
FROM_REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "weekly_activity_dashboard": ("weekly_activity", reports.weekly_activity_dashboard),
    "monthly_activity_dashboard": ("monthly_activity", reports.monthly_activity_dashboard),
    "monthly_heatmap": ("activity_heatmap", reports.monthly_heatmap),
}


@dataclass
class Build:
    fact_location: str
    calendar_location: str
    checks_location: str
    views: list[str] = field(default_factory=list)


def publish_views(stg: DataFrame, fact: DataFrame, calendar: DataFrame) -> list[str]:
    """Register staged rows, fact, calendar and every report as temporary SQL views."""
    names = {"stage_activities": stg, "activity_fact": fact, "date_dimension": calendar}
    for name, report in FACT_REPORTS.items():
        names[name] = report(fact)
    for name, df in names.items():
        df.createOrReplaceTempView(name)
    return list(names)


def build_warehouse(spark: SparkSession, raw: DataFrame, out: str) -> Build:
    """Stage, store fact and calendar, publish views and run the data checks."""
    stg = staging.stage_activities(raw)
    fact_location, calendar_location = f"{out}/activity_fact", f"{out}/date_dimension"
    warehouse.write_fact(warehouse.activity_fact(stg), fact_location)
    fact = warehouse.read_fact(spark, fact_location)
    warehouse.date_dimension(fact).write.mode("overwrite").parquet(calendar_location)  # the fact has the dates of all staged rows
    calendar = spark.read.parquet(calendar_location)
    views = publish_views(stg, fact, calendar)
    checks_location = f"{out}/data_tests"
    checks.data_tests({
        "stage_activities": stg, "date_dimension": calendar, "activity_fact": fact,
        "run_progression": reports.run_progression(fact),
        "weekly_training": reports.weekly_training(fact),
    }).write.mode("overwrite").parquet(checks_location)
    return Build(fact_location, calendar_location, checks_location, views)


def open_build(spark: SparkSession, out: str) -> list[str]:
    """Register a finished build's fact, calendar and reports as SQL views of this session; returns their names.

    Views last as long as a session does, so a new one calls this first.
    """
    fact, calendar = warehouse.read_fact(spark, f"{out}/activity_fact"), spark.read.parquet(f"{out}/date_dimension")
    names = {"activity_fact": fact, "date_dimension": calendar} | {name: report(fact) for name, report in FACT_REPORTS.items()}
    for name, df in names.items():
        df.createOrReplaceTempView(name)
    return list(names)


def store_reports(fact: DataFrame, folder: str) -> dict[str, str]:
    """Compute and store every report; returns the location of each.

    A report that is made from another one reads that one as stored, instead of computing it again.
    """
    locations: dict[str, str] = {}
    for name, report in FACT_REPORTS.items():
        base, derived = FROM_REPORTS.get(name, (None, None))
        rows = derived(fact.sparkSession.read.parquet(locations[base])) if base else report(fact)
        locations[name] = f"{folder}/{name}"
        rows.write.mode("overwrite").parquet(locations[name])
    return locations


def refresh_reports(spark: SparkSession, fact: DataFrame, out: str) -> DataFrame:
    """Recompute and store every report; returns (report, rows, location) per report."""
    rows = list(store_reports(fact, f"{out}/reports").items())
    listing = spark.createDataFrame(rows, "report string, location string")
    counts = [spark.read.parquet(loc).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), "rows") for name, loc in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "report")
