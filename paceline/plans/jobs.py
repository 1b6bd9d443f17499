"""Jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``raw_activities``, ``api_batches``, ``export_csvs`` as Parquet) and returns
the job's result as a DataFrame.  Jobs that store tables write them under a
fresh run folder in the cluster's shared folder (see ``paceline.session``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import checks, ingest, models, patterns, profiles, reports, staging, trends, warehouse
from paceline.plans import build, edit_sync, loads, upkeep, verified
from paceline.session import run_folder
from paceline.sources import api, archive, export_csv
from paceline.sources.raw_store import RawStore
from paceline.sources.tables import read_api_batches, read_exports, read_raw, table_path


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "raw_activities"))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_activities(raw_table(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as a full refresh of the raw table (lazy; not stored)."""
    return warehouse.activity_fact(staged(spark, data_dir))


# ---------------------------------------------------------------- warehouse

def stage_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by activity month and return it."""
    location = f"{run_folder(spark, 'activity_fact')}/activity_fact"
    warehouse.write_fact(fact(spark, data_dir), location)
    return warehouse.read_fact(spark, location)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.date_dimension(staged(spark, data_dir))


# ---------------------------------------------------------------- reports

def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_kpis(fact(spark, data_dir))


def club_run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.club_run_kpis(fact(spark, data_dir))


def kpis_by_activity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis_by_activity_type(fact(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_kpis(fact(spark, data_dir))


def activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_mix(fact(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_summary(fact(spark, data_dir))


def shoe_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shoe_usage(fact(spark, data_dir))


def run_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_progression(fact(spark, data_dir))


def weekly_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_training(fact(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_activity(fact(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_activity(fact(spark, data_dir))


def weekly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_analysis(fact(spark, data_dir))


def weekly_activity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_activity_dashboard(reports.weekly_activity(fact(spark, data_dir)))


def monthly_activity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_activity_dashboard(reports.monthly_activity(fact(spark, data_dir)))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.activity_heatmap(fact(spark, data_dir))


def monthly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_heatmap(reports.activity_heatmap(fact(spark, data_dir)))


# ---------------------------------------------------------------- checks

def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    f = warehouse.activity_fact(stg)
    return checks.data_tests({
        "stage_activities": stg,
        "date_dimension": warehouse.date_dimension(stg),
        "activity_fact": f,
        "run_progression": reports.run_progression(f),
        "weekly_training": reports.weekly_training(f),
    })


def duplicate_activity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_activity_ids(raw_table(spark, data_dir))


def null_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.null_required_fields(staged(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.column_null_profile(raw_table(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule violations and write them to a quarantine table."""
    location = f"{run_folder(spark, 'implausible_values')}/quarantine"
    checks.implausible_values(staged(spark, data_dir)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def activity_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.activity_type_spellings(raw_table(spark, data_dir))


# ---------------------------------------------------------------- loads

def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api_batches(spark, table_path(data_dir, "api_batches"))


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exports(spark, table_path(data_dir, "export_csvs"))


def _store(spark: SparkSession, data_dir: str, run: str) -> RawStore:
    return RawStore(spark, table_path(data_dir, "raw_activities"), f"{run}/raw_loads")


def api_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed files and write the malformed ones to quarantine."""
    batches = _batches(spark, data_dir)
    api.malformed_files(batches).write.mode("overwrite") \
        .parquet(f"{run_folder(spark, 'api_file_validation')}/quarantine")
    return api.api_file_validation(batches)


def api_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.api_activity_rows(_batches(spark, data_dir))


def api_batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every element as JSON Lines and read the landing back."""
    location = f"{run_folder(spark, 'api_batch_landing')}/landing"
    api.land_api_batches(_batches(spark, data_dir), location)
    return api.read_landed(spark, location).select(
        "file_name", "position", "id", "start_date_local", "distance", "moving_time")


def api_raw_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.api_raw_mapping(api.api_activity_rows(_batches(spark, data_dir)))


def api_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.api_unknown_keys(_batches(spark, data_dir))


def api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed API files into a raw store over the stored raw table; return
    the appended rows."""
    run = run_folder(spark, "api_ingest")
    result = loads.load_files(spark, _store(spark, data_dir, run), run, batches=_batches(spark, data_dir))
    return read_raw(spark, result.appended)


def api_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted and skipped objects of each valid file."""
    run = run_folder(spark, "api_load_counts")
    result = loads.load_files(spark, _store(spark, data_dir, run), run, batches=_batches(spark, data_dir))
    return spark.read.parquet(result.outcomes).where(F.col("status") != api.MALFORMED).select("file_name", "athlete_id", "inserted", "skipped")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    ingest.require_any_date(stg)
    return ingest.high_water_marks(stg)


def refetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.refetch_windows(api.api_file_validation(_batches(spark, data_dir)))


def activities_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    ingest.require_any_date(stg)
    return ingest.activities_after_mark(api.api_activity_rows(_batches(spark, data_dir)),
                                        ingest.high_water_marks(stg))


def export_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = export_csv.export_csv_rows(_exports(spark, data_dir))
    return rows.drop("exported_at")


def export_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "export_bulk_load")
    result = loads.load_files(spark, _store(spark, data_dir, run), run, exports=_exports(spark, data_dir))
    return read_raw(spark, result.appended)


def skipped_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped = ingest.api_raw_mapping(api.api_activity_rows(_batches(spark, data_dir)))
    return ingest.skipped_edits(mapped, raw_table(spark, data_dir))


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    taken = ingest.api_ingest_rows(api.api_activity_rows(_batches(spark, data_dir)), raw)
    taken_fact = warehouse.activity_fact(staging.stage_activities(taken))
    return ingest.lookback_misses(taken_fact, warehouse.activity_fact(staging.stage_activities(raw)))


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each athlete's raw activities as a CSV export, then read the raw table back from the files alone."""
    folder = f"{run_folder(spark, 'archive_restore')}/exports"
    archive.write_archive(raw_table(spark, data_dir), folder)
    return archive.restore(spark, folder)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API files, then upsert the refreshed facts into the stored fact."""
    run = run_folder(spark, "fact_incremental_merge")
    store = _store(spark, data_dir, run)
    loads.load_files(spark, store, f"{run}/load", batches=_batches(spark, data_dir))
    target = fact(spark, data_dir)
    delta = warehouse.merge_delta(target, warehouse.activity_fact(staging.stage_activities(store.read())))
    delta.write.parquet(f"{run}/delta")  # read twice: by the merge and by the quarantine
    merged, quarantined = warehouse.apply_delta(target, spark.read.schema(delta.schema).parquet(f"{run}/delta"))
    quarantined.write.mode("overwrite").parquet(f"{run}/quarantine")
    location = f"{run}/activity_fact"
    warehouse.write_fact(merged, location)
    return warehouse.read_fact(spark, location)


def scheduled_warehouse_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One run per month of arrival on a lasting warehouse at ``root``; returns the record of all runs."""
    store = upkeep.Warehouse(spark, root or run_folder(spark, "scheduled_warehouse_runs"), table_path(data_dir, "raw_activities"))
    return upkeep.replay_months(store, _batches(spark, data_dir), _exports(spark, data_dir))


def fact_backfill_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API files, merge the fact with its lookback, then repair what the merge missed; returns the changed months."""
    run = run_folder(spark, "fact_backfill_repair")
    store = upkeep.Warehouse(spark, run, table_path(data_dir, "raw_activities"))
    store.start()
    loads.load_files(spark, store.raw, f"{run}/work/load", batches=_batches(spark, data_dir))
    store.merge_fact(f"{run}/work/merge")
    return store.repair_fact(f"{run}/work/repair")


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store five reports by month, load and merge the API files, then rewrite only the months that change."""
    run = run_folder(spark, "incremental_report_refresh")
    store = upkeep.Warehouse(spark, run, table_path(data_dir, "raw_activities"))
    store.start()
    stored = upkeep.StoredReports(store)
    stored.start()
    load = loads.load_files(spark, store.raw, f"{run}/work/load", batches=_batches(spark, data_dir))
    changed = store.merge_fact(f"{run}/work/merge")
    loaded = warehouse.activity_fact(staging.stage_activities(read_raw(spark, load.appended)))
    return stored.refresh(changed, loaded, staged(spark, data_dir), f"{run}/work/refresh")


def activity_edit_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the API files, then bring edits of known activities into the stored raw table and fact; returns the changed rows."""
    run = run_folder(spark, "activity_edit_sync")
    store = _store(spark, data_dir, run)
    loads.load_files(spark, store, f"{run}/work/load", batches=_batches(spark, data_dir))
    tables = edit_sync.EditableTables(spark, f"{run}/warehouse")
    tables.start(store.read())
    return tables.sync(_batches(spark, data_dir), f"{run}/work/sync")


# ---------------------------------------------------------------- patterns and trends

def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.activity_streaks(fact(spark, data_dir))


def weekly_run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.weekly_run_streaks(fact(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.activity_sessions(fact(spark, data_dir))


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.overlapping_activities(fact(spark, data_dir))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.duplicate_uploads(fact(spark, data_dir))


def duplicate_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.duplicate_upload_groups(spark, patterns.duplicate_uploads(fact(spark, data_dir)))


def gear_mileage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.gear_mileage_milestones(fact(spark, data_dir))


def start_time_punchcard(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.start_time_punchcard(fact(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.distance_histogram(fact(spark, data_dir))


def commute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.commute_summary(fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(fact(spark, data_dir))


def inactive_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.inactive_athletes(fact(spark, data_dir))


def monthly_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_active_athletes(fact(spark, data_dir))


def approx_monthly_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_monthly_active_athletes(fact(spark, data_dir))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_pace_quantiles(fact(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.activity_rollup(fact(spark, data_dir))


def year_to_date_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_to_date_distance(fact(spark, data_dir))


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year_monthly(fact(spark, data_dir))


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.personal_records(fact(spark, data_dir))


def race_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.race_time_predictions(fact(spark, data_dir))


def best_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.best_weeks(fact(spark, data_dir))


def monthly_distance_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_distance_leaderboard(fact(spark, data_dir))


def athlete_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.athlete_distance_percentiles(fact(spark, data_dir))


def acute_chronic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.acute_chronic_load(fact(spark, data_dir))


def fitness_fatigue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fitness_fatigue_form(fact(spark, data_dir))


def training_monotony_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.training_monotony_strain(fact(spark, data_dir))


def weekly_ramp_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_ramp_flags(fact(spark, data_dir))


def pace_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pace_trend_slope(fact(spark, data_dir))


def heart_rate_zone_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.heart_rate_zone_time(fact(spark, data_dir))


def eddington_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.eddington_number(fact(spark, data_dir))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.year_in_review(fact(spark, data_dir))


def gear_retirement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.gear_retirement_forecast(fact(spark, data_dir), spark.read.parquet(table_path(data_dir, "gear")))


#: Seed of the review sample; the same seed and table give the same rows.
SAMPLE_SEED = 20240105


def stratified_activity_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """One percent of every activity type, drawn by a seeded hash of each raw row's
    content, so that the same rows give the same sample wherever they are stored."""
    raw = read_raw(spark, table_path(data_dir, "raw_activities"))
    raw = raw.withColumn("row_key", F.xxhash64(*raw.columns))
    f = warehouse.activity_fact(staging.stage_activities(raw), keep=["row_key"])
    return trends.stratified_sample(f, "row_key", seed).select(
        "activity_id", "athlete_id", "activity_type", "activity_date", "distance_km",
        "moving_time_seconds", "pace_min_per_km")


# ---------------------------------------------------------------- learned fills and profiles

def calorie_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.calorie_imputation(fact(spark, data_dir))


def activity_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.activity_type_classifier(fact(spark, data_dir))


def athlete_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.athlete_segments(fact(spark, data_dir))


# ---------------------------------------------------------------- builds

def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build from the raw table; returns the stored fact."""
    result = build.build_warehouse(spark, raw_table(spark, data_dir), run_folder(spark, "warehouse_build"))
    return warehouse.read_fact(spark, result.fact_location)


def verified_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and publish a warehouse without faulty rows; returns the published fact."""
    out = verified.build_verified(spark, raw_table(spark, data_dir), run_folder(spark, "verified_warehouse_build"))
    return warehouse.read_fact(spark, f"{out}/activity_fact")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled run: load new API files and exports, rebuild the warehouse from the
    grown raw table, recompute every report and run the checks.  Returns one row
    per stored report with its row count."""
    run = run_folder(spark, "report_refresh")
    store = _store(spark, data_dir, run)
    loads.load_files(spark, store, f"{run}/load", batches=_batches(spark, data_dir), exports=_exports(spark, data_dir))
    result = build.build_warehouse(spark, store.read(), f"{run}/warehouse")
    return build.refresh_reports(spark, warehouse.read_fact(spark, result.fact_location), run)
