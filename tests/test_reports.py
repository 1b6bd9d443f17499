"""Golden-case answers worked by hand from the report definitions."""

import pytest
from pyspark.sql import functions as F

from paceline.operators import reports, staging, warehouse
from tests.rows import golden_raw, raw_frame, raw_row


@pytest.fixture(scope="module")
def fact(spark):
    return warehouse.activity_fact(staging.stage_activities(golden_raw(spark))).cache()


def by_id(df, col):
    return {r["activity_id"]: r[col] for r in df.collect()}


def test_stage_pace_and_midnight(spark):
    stg = staging.stage_activities(golden_raw(spark))
    assert by_id(stg, "pace_min_per_km") == {1: 5.0, 2: 6.0, 3: 5.5, 4: 12.0, 5: None, 6: None, 7: 5.0}
    two = stg.where("activity_id = 2").first()
    assert two.activity_datetime.hour == 0 and two.activity_day_of_week_number == 0
    assert two.day_name == "Sunday   " and two.month_name == "Dec" and two.is_weekend


def test_stage_fails_on_bad_date(spark):
    bad = raw_frame(spark, [raw_row(1, "not a date", "Run")])
    with pytest.raises(Exception):
        staging.stage_activities(bad).collect()


def test_stage_reads_extra_spaces_and_null_date(spark):
    rows = raw_frame(spark, [raw_row(1, "Jan  5,  2024,  7:03:09 AM", "Run"), raw_row(2, None, None)])
    got = by_id(staging.stage_activities(rows), "activity_datetime")
    assert got[1].isoformat() == "2024-01-05T07:03:09" and got[2] is None


def test_calendar(fact):
    cal = warehouse.date_dimension(fact)
    assert cal.count() == 71
    assert cal.select("week_number").distinct().count() >= 10
    assert warehouse.calendar_weeks(fact).count() == 11
    assert warehouse.calendar_months(fact).count() == 4


def test_run_kpis(fact):
    r = reports.run_kpis(fact).first()
    assert (r.total_runs, r.total_distance_km, r.total_elevation_gain_m, r.total_moving_time_hours,
            r.total_calories, r.avg_pace_min_per_km, r.longest_run_km) == (5, 35.0, 390.0, 3.48, 2050.0, 5.97, 12.0)
    assert reports.club_run_kpis(fact).first().total_runs == 5


def test_run_kpis_without_runs(spark):
    f = warehouse.activity_fact(staging.stage_activities(
        raw_frame(spark, [raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Ride", 10.0, 1000.0)])))
    r = reports.run_kpis(f).first()
    assert r.total_runs == 0 and r.total_distance_km is None
    empty = reports.club_run_kpis(f.limit(0)).collect()
    assert len(empty) == 1 and empty[0].total_runs == 0


def test_kpis_by_type(fact):
    rows = {r.activity_type: r for r in reports.kpis_by_activity_type(fact).collect()}
    assert set(rows) == {"Run", "Walk"}
    assert rows["Run"].activity_count == 4 and rows["Run"].avg_pace_min_per_km == 5.4
    assert rows["Walk"].avg_pace_min_per_km == 12.0


def test_kpis_by_type_null_type_is_zero_row(spark):
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [
        raw_row(1, "Jan 5, 2024, 7:03:09 AM", None, 10.0, 1000.0),
        raw_row(2, "Jan 6, 2024, 7:03:09 AM", "Run", 5.0, 1500.0)])))
    rows = {r.activity_type: r for r in reports.kpis_by_activity_type(f).collect()}
    assert rows[None].activity_count == 0 and rows[None].total_distance_km == 0
    assert rows[None].avg_pace_min_per_km is None
    monthly = {r.activity_type: r for r in reports.monthly_kpis(f).collect()}
    assert monthly[None].total_distance_km == 10.0


def test_row_counts(fact):
    assert reports.monthly_kpis(fact).count() == 3
    assert reports.activity_mix(fact).count() == 5
    summary = reports.monthly_summary(fact)
    assert summary.count() == 3
    jan = summary.where(F.month("month_start_date") == 1).first()
    assert jan.run_distance_km == 0.0 and jan.walk_distance_km is None and jan.avg_run_pace_min_per_km is None


def test_shoe_usage_order(fact, spark):
    rows = [(r.activity_gear, r.total_distance_km) for r in reports.shoe_usage(fact).collect()]
    assert rows == [("A", 15.0), ("B", 12.0), ("Unknown", 8.0)]
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [
        raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Run", 5.0, 1500.0, gear="X"),
        raw_row(2, "Jan 6, 2024, 7:03:09 AM", "Run", None, 1500.0, gear="N")])))
    assert [r.activity_gear for r in reports.shoe_usage(f).collect()] == ["N", "X"]


def test_run_progression(fact):
    rows = reports.run_progression(fact).orderBy("week_start_date").collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.avg_pace_min_per_km, first.avg_heart_rate, first.terrain_adjusted_pace,
            first.heart_rate_to_pace_ratio, first.terrain_adjusted_hr_pace_ratio) == (5.5, 155.0, 5.6, 28.18, 27.68)
    assert [r.pace_change_vs_previous_week for r in rows] == [None, 0.0, None, None]
    assert rows[-1].rolling_4wk_avg_pace_min_per_km == 5.33


def test_weekly_training(fact):
    rows = reports.weekly_training(fact).orderBy("week_start_date").collect()
    assert [r.rolling_4wk_distance_km for r in rows] == [15.0, 11.5, 7.67, 5.75, 2.0, 0, 0, 0, 0, 0, 3.0]
    assert [r.rolling_8wk_distance_km for r in rows] == [15.0, 11.5, 7.67, 5.75, 4.6, 3.83, 3.29, 2.88, 1.0, 0, 1.5]


def test_grids(fact):
    weekly = reports.weekly_activity(fact)
    assert weekly.count() == 22
    first_run = weekly.orderBy("week_start_date").where("activity_type = 'Run'").first()
    assert first_run.avg_pace_min_per_km == 5.67
    assert reports.weekly_activity_dashboard(weekly).count() == 22
    monthly = reports.monthly_activity(fact)
    assert monthly.count() == 8
    jan = monthly.where(F.month("month_start_date") == 1).collect()
    assert all(r.activity_count == 0 and r.avg_pace_min_per_km is None for r in jan)
    dash = reports.monthly_activity_dashboard(monthly).where(F.month("month_start_date") == 3).first()
    assert dash.month_label == "Mar 2025"


def test_weekly_analysis(fact):
    wa = reports.weekly_analysis(fact)
    assert by_id(wa, "week_of_month") == {1: 1, 2: 1, 3: 2, 4: 2, 5: 1, 6: 2, 7: 1}
    assert by_id(wa, "activity_day_of_week_number")[2] == 7
    assert by_id(wa, "week_label")[1] == "Dec 23"


def test_heatmaps(fact):
    hm = reports.activity_heatmap(fact)
    assert hm.count() == 72
    dec30 = hm.where("activity_date = DATE'2024-12-30'").collect()
    assert len(dec30) == 2 and {r.year_week for r in dec30} == {"2024-01"}
    assert hm.where("activity_date = DATE'2025-01-08'").first().activity_type == "No Activity"
    buckets = {str(r.activity_date): r.effort_bucket for r in hm.where("activity_count > 0").collect()
               if r.activity_type in ("Run", "Walk")}
    assert buckets["2024-12-23"] == 1 and buckets["2024-12-29"] == 3 and buckets["2025-01-14"] == 5
    mh = reports.monthly_heatmap(hm).collect()
    assert [r.total_relative_effort for r in mh] == [56, 151, 0, 90]
    assert [r.effort_bucket for r in mh] == [1, 2, 0, 1]
    assert mh[0].month_label == "December"


@pytest.mark.parametrize("effort,bucket", [(0, 0), (10, 1), (11, 2), (40, 2), (41, 3), (90, 3),
                                           (91, 4), (150, 4), (151, 5)])
def test_daily_bucket_edges(spark, effort, bucket):
    got = spark.range(1).select(reports.effort_bucket(F.lit(effort), reports.DAILY_EFFORT_BOUNDS)).first()[0]
    assert got == bucket


def test_round_half_away_on_exact_value(spark):
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [
        raw_row(1, "Jan 5, 2024, 7:03:09 AM", "Run", 1.005, 60.0, gain=0.125),
        raw_row(2, "Jan 5, 2024, 9:03:09 AM", "Run", 1.0, 60.0, gain=0.0)])))
    r = reports.run_kpis(f).first()
    assert r.total_distance_km == 2.01
