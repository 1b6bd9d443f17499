"""Loading new activities: API mapping, high-water marks, first-copy-wins
selection of new ids, per-file load counts, bulk export loads and the
reports that explain what a load leaves out.

Selecting new rows is an anti-join against the raw table's ids followed by
a ``min_by`` aggregate per id, so repeated ids are resolved with partial
aggregation rather than by collecting a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import epoch_seconds, format_activity_datetime, iso_wall_clock
from paceline.operators.warehouse import merge_cutoffs
from paceline.schemas import RAW_COLUMNS, RAW_SCHEMA

#: Source file name written on rows that came from the API.
API_SOURCE_FILENAME = "api_feed"


def _null(name: str) -> Column:
    return F.lit(None).cast(RAW_SCHEMA[name].dataType).alias(name)


def _speed(distance: Column, seconds: Column) -> Column:
    """distance / seconds when both are non-zero; NULL otherwise."""
    return F.when((distance != 0) & (seconds != 0), distance / seconds)


def _km_from_metres(distance: Column) -> Column:
    """Metres to kilometres rounded to 2 places on the double's exact binary value
    (2675 m gives 2.67), as the loader's float rounding does."""
    text = F.format_number(distance / 1000, 2)
    return F.regexp_replace(text, ",", "").cast("double")


def api_raw_mapping(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map parsed API activities to raw columns, keyed by file name and position; ``keep`` names columns to carry."""
    d = F.col("distance")
    raw_cols = {
        "activity_id": F.col("id"),
        "activity_date": format_activity_datetime(iso_wall_clock("start_date_local")),
        "activity_name": F.col("name"),
        "activity_type": F.col("type"),
        "distance_km": _km_from_metres(d),
        "distance_m": d,
        "elapsed_time": F.col("elapsed_time"),
        "moving_time": F.col("moving_time"),
        "elevation_gain": F.col("total_elevation_gain"),
        "average_speed": _speed(d, F.col("moving_time")),
        "max_speed": F.col("max_speed"),
        "average_heart_rate": F.col("average_heartrate"),
        "max_heart_rate": F.col("max_heartrate"),
        "relative_effort": F.col("suffer_score"),
        "calories": F.col("calories"),
        "activity_gear": F.col("gear_id"),
        "filename": F.lit(API_SOURCE_FILENAME),
        "commute": F.col("commute"),
        "flagged": F.when(F.col("flagged"), 1.0).otherwise(0.0),
        "from_upload": F.when(F.col("manual"), 1.0).otherwise(0.0),
        "average_grade": F.col("average_grade"),
        "max_grade": F.col("max_grade"),
        "average_elapsed_speed": _speed(d, F.col("elapsed_time")),
        "athlete_id": F.col("athlete_id"),
    }
    out = [raw_cols[c].cast(RAW_SCHEMA[c].dataType).alias(c) if c in raw_cols else _null(c)
           for c in RAW_COLUMNS]
    return rows.select("file_name", "position", *keep, *out)


def first_new_per_id(candidates: DataFrame, raw: DataFrame, id_col: str,
                     order_cols: Sequence[str]) -> DataFrame:
    """Rows whose id is not in the raw table, keeping the first row per id in
    ``order_cols`` order.  Rows with a NULL id are never taken."""
    known = raw.select(F.col("activity_id").alias(id_col))
    fresh = candidates.where(F.col(id_col).isNotNull()).join(known, id_col, "left_anti")
    payload = [c for c in fresh.columns if c != id_col]
    first = (fresh.groupBy(id_col)
             .agg(F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_row")))
    return first.select(id_col, "_row.*").select(*candidates.columns)


#: Load order of API objects.
API_ORDER = ["fetched_at", "file_name", "position"]
#: Load order of export records.
EXPORT_ORDER = ["exported_at", "file_name", "record_number"]


def take_api_activities(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Parsed API rows a load appends: new ids, first copy in load order."""
    return first_new_per_id(rows, raw, "id", API_ORDER)


def api_ingest_rows(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """The raw rows one API load appends."""
    taken = take_api_activities(rows, raw)
    return api_raw_mapping(taken).select(*RAW_COLUMNS)


def refetch_windows(files: DataFrame) -> DataFrame:
    """Periods per athlete whose landed files were unusable and must be fetched again.

    ``files`` is what ``api_file_validation`` returns.  Malformed files without a usable
    one between them, in order of arrival, form one window; it is named by the last usable
    file before it, found within a day and carried on from day to day.
    """
    place = F.struct("fetched_at", "file_name")
    usable = F.when(F.col("status") != "malformed", place)
    rows = files.withColumns({"day": F.to_date("fetched_at"), "usable": usable})
    so_far = Window.partitionBy("athlete_id", "day").orderBy("fetched_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("athlete_id", "day").agg(F.max("usable").alias("last")).select(
        "athlete_id", "day", F.max("last").over(earlier).alias("carried"))
    broken = rows.withColumn("before", F.max("usable").over(so_far)).where("usable is null").join(days, ["athlete_id", "day"])
    return (broken.groupBy("athlete_id", F.coalesce("before", "carried").alias("before"))
            .agg(F.max(place).alias("last"), F.count(F.lit(1)).alias("malformed_files"))
            .select("athlete_id", F.col("last.file_name").alias("last_file_name"), F.col("before.fetched_at").alias("fetch_after"),
                    F.col("last.fetched_at").alias("fetch_until"), "malformed_files"))


def high_water_marks(stg: DataFrame) -> DataFrame:
    """Latest start per athlete as a wall clock and as 64-bit epoch seconds (read as UTC)."""
    marks = (stg.where(F.col("activity_datetime").isNotNull())
             .groupBy("athlete_id")
             .agg(F.max("activity_datetime").alias("latest_start_local")))
    return marks.select("athlete_id", "latest_start_local",
                        epoch_seconds("latest_start_local").alias("latest_epoch"))


def require_any_date(stg: DataFrame) -> None:
    """Fail when no staged row has a start time: there is no mark to fetch after."""
    if stg.where(F.col("activity_datetime").isNotNull()).limit(1).isEmpty():
        raise ValueError("no activity has a start time, so there is no high-water mark")


def activities_after_mark(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Parsed API rows starting strictly after their athlete's mark; athletes
    without a mark keep every dated row."""
    start = iso_wall_clock("start_date_local")
    j = rows.withColumn("start_local", start).join(
        marks.select("athlete_id", "latest_start_local"), "athlete_id", "left")
    keep = F.col("start_local").isNotNull() & (
        F.col("latest_start_local").isNull() | (F.col("start_local") > F.col("latest_start_local")))
    return j.where(keep).select("file_name", "position", "athlete_id", "id", "start_local")


def export_bulk_rows(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Export records a bulk load appends: new ids, first record in export order."""
    return take_export_records(records, raw).select(*RAW_COLUMNS)


def take_export_records(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Parsed export records a bulk load appends, with their file and place in it."""
    return first_new_per_id(records, raw, "activity_id", EXPORT_ORDER)


#: Columns compared to tell an edited API copy from a repeat of a raw row.
EDIT_COLUMNS = ["activity_name", "activity_type", "distance_m", "moving_time", "elapsed_time"]


def skipped_edits(mapped: DataFrame, raw: DataFrame) -> DataFrame:
    """API rows of already loaded ids whose content differs from every raw version."""
    known_ids = raw.select("activity_id").where(F.col("activity_id").isNotNull()).distinct()
    cands = mapped.join(known_ids, "activity_id", "left_semi")
    r = raw.select(*[F.col(c).alias(f"_r_{c}") for c in ["activity_id", *EDIT_COLUMNS]])
    cond = cands["activity_id"] == r["_r_activity_id"]
    for c in EDIT_COLUMNS:
        cond = cond & cands[c].eqNullSafe(r[f"_r_{c}"])
    edits = cands.join(r, cond, "left_anti")
    versions = (raw.join(edits.select("activity_id").distinct(), "activity_id", "left_semi")
                .groupBy(*raw.columns).count()
                .groupBy("activity_id").agg(F.count(F.lit(1)).alias("raw_versions")))
    return edits.join(versions, "activity_id", "left").select(
        "file_name", "position", "activity_id", "athlete_id",
        F.col("activity_name").alias("api_name"), "raw_versions")


def lookback_misses(taken_fact: DataFrame, target_fact: DataFrame,
                    lookback_days: int = 3) -> DataFrame:
    """Taken activities an incremental merge never brings in: dated on or before
    their athlete's cutoff, or undated, for athletes with a dated fact row."""
    cutoffs = merge_cutoffs(target_fact, lookback_days)
    j = taken_fact.join(cutoffs, "athlete_id")
    missed = F.col("activity_date").isNull() | (F.col("activity_date") <= F.col("cutoff_date"))
    return j.where(missed).select(
        "activity_id", "athlete_id", "activity_date", "cutoff_date",
        F.datediff("cutoff_date", "activity_date").alias("days_before_cutoff"))
