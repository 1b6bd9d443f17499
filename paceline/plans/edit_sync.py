"""Edits that athletes make after an activity was loaded, brought into the stored raw table and fact.

A load takes only new ids and a merge only recent dates, so later edits pass both by.  Here the newest API copy
of each activity is compared with what is stored, and only months with a change are written again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions import month_start, parse_activity_datetime
from paceline.operators import differences, ingest, staging, warehouse
from paceline.operators.checks import normalized_type
from paceline.operators.differences import MONTH
from paceline.plans.upkeep import bring_up_to_date
from paceline.schemas import RAW_COLUMNS, RAW_SCHEMA
from paceline.sources import api
from paceline.sources.monthly_table import MonthlyTable

#: The API keys that each raw column is made of.  Columns that are not named keep what they hold.
SOURCE_KEYS = {
    "activity_date": ["start_date_local"],
    "activity_name": ["name"],
    "activity_type": ["type"],
    "distance_km": ["distance"],
    "distance_m": ["distance"],
    "elapsed_time": ["elapsed_time"],
    "moving_time": ["moving_time"],
    "elevation_gain": ["total_elevation_gain"],
    "average_speed": ["distance", "moving_time"],
    "max_speed": ["max_speed"],
    "average_heart_rate": ["average_heartrate"],
    "max_heart_rate": ["max_heartrate"],
    "relative_effort": ["suffer_score"],
    "calories": ["calories"],
    "activity_gear": ["gear_id"],
    "commute": ["commute"],
    "flagged": ["flagged"],
    "from_upload": ["manual"],
    "average_grade": ["average_grade"],
    "max_grade": ["max_grade"],
    "average_elapsed_speed": ["distance", "elapsed_time"],
}


def newest_copies(batches: DataFrame) -> DataFrame:
    """(activity_id, newest): the raw values and given keys of each activity's newest API copy.

    The latest fetch counts, then the last file name, and within a file the first position.
    """
    rows = api.api_rows_with_keys(batches).where("id is not null")
    mapped = ingest.api_raw_mapping(rows, keep=["fetched_at", "given_keys"])
    newest = F.max_by(F.struct("given_keys", *SOURCE_KEYS), F.struct("fetched_at", "file_name", -F.col("position")))
    return mapped.groupBy("activity_id").agg(newest.alias("newest"))


def _edited(column: str) -> Column:
    """What a stored column holds after the edit; a missing or null key leaves it alone."""
    stored, new = F.col(column), F.col(f"newest.{column}")
    given = F.array_size(F.array_except(F.array(*map(F.lit, SOURCE_KEYS[column])), "newest.given_keys")) == 0
    if column == "activity_type":  # another spelling of the same type is no edit
        given = given & ~normalized_type(stored).eqNullSafe(normalized_type(new))
    return F.when(given, new).otherwise(stored)


def with_edits(raw: DataFrame, newest: DataFrame, how: str = "left") -> DataFrame:
    """Stored rows as they are after the edits, with ``is_changed`` and the ``stored_date`` they had.

    Repeated rows are all edited.  ``how="inner"`` leaves out rows without an API copy.
    """
    after = {c: _edited(c) for c in SOURCE_KEYS}
    changed = reduce(or_, [~F.col(c).eqNullSafe(value) for c, value in after.items()])
    return raw.join(newest, "activity_id", how).select(
        *[after[c].alias(c) if c in after else F.col(c) for c in RAW_COLUMNS], changed.alias("is_changed"), F.col("activity_date").alias("stored_date"))


def _month(date_text: str) -> Column:
    return month_start(parse_activity_datetime(date_text))


class EditableTables:
    """The raw table and its fact below ``root``, both stored by month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = MonthlyTable(spark, f"{root}/raw_activities", RAW_SCHEMA, _month("activity_date"))
        empty = warehouse.activity_fact(staging.stage_activities(spark.createDataFrame([], RAW_SCHEMA)))
        self.fact = MonthlyTable(spark, f"{root}/activity_fact", empty.schema, differences.activity_month())

    def full_fact(self) -> DataFrame:
        return warehouse.activity_fact(staging.stage_activities(self.raw.read()))

    def start(self, raw: DataFrame) -> None:
        """Store a raw table and its fact, unless they are there."""
        if not self.raw.exists():
            self.raw.replace(raw)
        if not self.fact.exists():
            self.fact.replace(self.full_fact())

    def sync(self, batches: DataFrame, work: str) -> DataFrame:
        """Bring in the newest API copies; returns each stored row that changed, as it is now.

        The raw table changes as a whole or not at all.  The fact is compared with it in every run, so a run
        that stopped between the two is completed by the next one.  A second run changes and returns nothing.
        """
        copies = newest_copies(batches)
        copies.write.mode("overwrite").parquet(f"{work}/newest_copies")
        copies = self.spark.read.schema(copies.schema).parquet(f"{work}/newest_copies")
        edited = with_edits(self.raw.read(), copies, "inner").where("is_changed")
        edited.write.mode("overwrite").parquet(f"{work}/edited")
        edited = self.spark.read.schema(edited.schema).parquet(f"{work}/edited")
        # An edited date moves a row, so the month it leaves is written too.
        months = edited.select(F.explode(F.array(_month("stored_date"), _month("activity_date"))).alias(MONTH)).distinct()
        if not edited.isEmpty():
            self.raw.replace(with_edits(self.raw.read(months), copies), months)
        bring_up_to_date(self.fact, self.full_fact(), f"{work}/fact")
        return edited.select(*RAW_COLUMNS)
