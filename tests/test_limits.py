"""Inputs beyond usual sizes and shapes: long fields, long chains, many types, text after JSON, late files."""

import json
import re

import pandas as pd
from pyspark.sql import functions as F

from paceline.functions import iso_wall_clock
from paceline.operators import checks, models, reports, staging, warehouse
from paceline.operators.components import connected_components
from paceline.plans import build
from paceline.sources import api
from tests.rows import golden_raw, raw_frame, raw_row
from tests.test_ingest import batches


def test_chain_of_300_is_one_component(spark):
    links = spark.range(299).select((F.col("id") * 7 % 300).alias("src"), ((F.col("id") + 1) * 7 % 300).alias("dst"))
    assert {(r.component, r["count"]) for r in connected_components(links).groupBy("component").count().collect()} == {(0, 300)}


def test_text_after_an_array_is_malformed(spark):
    files = [(str(i), 1, "2024-01-12 09:00:00", body) for i, body in enumerate([
        '[{"id":1}][{"id":2}]', '[{"id":1}] oops]', ' [{"id":1}]\n', '[{"id":1}]]', '[{"id":1}]],[[2]', '[]]', '[1],[2]]', ' [ ] '])]
    assert [r.status for r in api.api_file_validation(batches(spark, files)).orderBy("file_name").collect()] == \
        ["malformed", "malformed", "ok", "malformed", "malformed", "malformed", "malformed", "empty"]


def test_a_date_alone_keeps_its_day(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05T07:03:09-05:00",)], "t string").select(iso_wall_clock("t").alias("t")).collect()
    assert [str(r.t) for r in rows] == ["2024-01-05 00:00:00", "2024-01-05 07:03:09"]


def test_exact_half_of_a_ratio_rounds_up(spark):
    fact = spark.createDataFrame([(1, p, h) for p, h in ((5.8, 150.0), (5.9, 150.0), (5.9, 151.0))], "athlete_id long, pace_min_per_km double, average_heart_rate double")
    fact = fact.selectExpr("*", "true as is_run", "date'2024-01-02' as activity_date", "5D as distance_km", "1800 as moving_time_seconds",
                           "0D as elevation_gain_m", "1D as calories")
    row = reports.run_progression(fact).first()
    assert (row["heart_rate_to_pace_ratio"], row["terrain_adjusted_hr_pace_ratio"]) == (25.63, 25.63)


def test_more_types_than_default_bins(spark):
    rows = spark.range(280).selectExpr("concat('type ', id % 70) as activity_type", "cast(id as double) as calories",
                                       *[f"cast(id % 9 as double) as {c}" for c in models.CALORIE_FEATURES])
    assert models.predict_calories(models.fit_calorie_model(rows), rows).count() == 280


def test_calendars_are_made_by_many_tasks(spark):
    raw = raw_frame(spark, [raw_row(10 * a + k, f"Jan {5 + k}, 20{10 + k}, 7:00:00 AM", "Run", 5.0, 1500.0, athlete_id=a) for a in range(20) for k in (0, 9)])
    days = warehouse.date_dimension(staging.stage_activities(raw))
    tasks = days.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 20 * 3297


def test_calendar_labels_equal_formatted_dates(spark):
    raw = raw_frame(spark, [raw_row(1, "Dec 28, 0999, 7:00:00 AM", "Run"), raw_row(2, "Jan 9, 1001, 7:00:00 AM", "Run"),
                            raw_row(3, "Feb 27, 2023, 7:00:00 AM", "Run", athlete_id=2), raw_row(4, "Mar 2, 2024, 7:00:00 AM", "Run", athlete_id=2)])
    formatted = {"date_key": "int(date_format(date_day, 'yyyyMMdd'))", "month_name": "rpad(date_format(date_day, 'MMMM'), 9, ' ')",
                 "month_short": "date_format(date_day, 'MMM')", "day_name": "rpad(date_format(date_day, 'EEEE'), 9, ' ')",
                 "month_year": "date_format(date_day, 'MMM yyyy')"}
    days = warehouse.date_dimension(staging.stage_activities(raw))
    assert days.where(" OR ".join(f"NOT {c} <=> {text}" for c, text in formatted.items())).count() == 0


def test_column_profile_counts_narrow_rows(spark):
    rows = spark.createDataFrame([(1, 0.0, "a", True), (1, -0.0, "A", None), (None, float("nan"), None, None)], "i long, d double, s string, b boolean")
    profile = checks.column_null_profile(rows, rows.columns)
    assert sorted(map(tuple, profile.collect())) == [("b", 2, 1, 1), ("d", 0, 3, 2), ("i", 1, 2, 1), ("s", 1, 2, 2)]
    assert sorted(map(tuple, checks.column_null_profile(rows.limit(0), ["i", "s"]).collect())) == [("i", 0, 0, 0), ("s", 0, 0, 0)]
    # An Expand would copy every whole row once for each column.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


def test_reports_of_reports_read_the_stored_one(spark, work, monkeypatch):
    def again(fact):
        raise AssertionError("the weekly grid is stored already")
    monkeypatch.setattr(build, "FACT_REPORTS", {"weekly_activity": reports.weekly_activity, "weekly_activity_dashboard": again})
    fact = warehouse.activity_fact(staging.stage_activities(golden_raw(spark)))
    stored = build.store_reports(fact, work)
    expected = reports.weekly_activity_dashboard(reports.weekly_activity(fact))
    found = spark.read.parquet(stored["weekly_activity_dashboard"])
    assert found.columns == expected.columns and sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_weekly_and_monthly_calendars_are_made_by_many_tasks(spark):
    fact = spark.range(40).selectExpr("id % 20 as athlete_id", "date_add(date'2020-01-06', int(id div 20) * 700) as activity_date")
    for calendar, periods in ((warehouse.calendar_weeks, 101), (warehouse.calendar_months, 24)):
        tasks = calendar(fact).groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 20 * periods


def test_checks_of_a_calendar_do_not_shuffle_its_days(spark):
    days = warehouse.date_dimension(staging.stage_activities(golden_raw(spark)))
    found = checks.declared_checks("date_dimension", days, ["date_key", "date_day"], ["date_key"], ["athlete_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(athlete_id" in plan and not re.search(r"hashpartitioning\([^)]*date_(key|day)", plan)
    assert {(r.column_name, r.test, r.failures) for r in found.collect()} == {("date_key", "unique", 0), ("date_day", "unique", 0), ("date_key", "not_null", 0)}


def test_storing_the_fact_computes_each_row_once(spark, work):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        seen.add(1)
        return name

    fact = warehouse.activity_fact(staging.stage_activities(golden_raw(spark)))
    warehouse.write_fact(fact.withColumn("activity_name", counted("activity_name")), f"{work}/fact")
    assert seen.value == fact.count()
    assert sorted(warehouse.read_fact(spark, f"{work}/fact").collect()) == sorted(fact.collect())
