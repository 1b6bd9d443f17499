"""Sequence, interval and ranking operators against brute-force Python versions
on small tables built here, including repeated rows, NULLs and cross-hour chains."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from paceline.operators import staging, trends, warehouse
from paceline.operators.components import connected_components
from tests.rows import raw_frame, raw_row

T0 = datetime(2024, 3, 1, 5, 0, 0)


def text(ts):
    return ts.strftime("%b ") + str(ts.day) + ts.strftime(", %Y, ") + str(int(ts.strftime("%I"))) + ts.strftime(":%M:%S %p")


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(5)
    rows, specs = [], []
    for i in range(1, 241):
        athlete = rnd.choice([1, 1, 1, 2, 3])
        start = T0 + timedelta(days=rnd.randrange(0, 40), seconds=rnd.randrange(0, 86400))
        if i % 17 == 0 and specs:
            prev = specs[-1]
            start = prev["start"] + timedelta(seconds=rnd.randrange(0, 50))
            athlete = prev["athlete"]
        elapsed = rnd.choice([600, 1800, 3600, 5400, 7200, 20000])
        km = round(rnd.uniform(0, 20), 2) if i % 11 else None
        typ = rnd.choice(["Run", "Run", "Ride", "Walk", None])
        gear = rnd.choice(["G1", "G2", None])
        effort = rnd.choice([None, 0, 5, 33, 80, 200])
        spec = dict(id=i, athlete=athlete, start=start, elapsed=elapsed, km=km, type=typ, gear=gear,
                    effort=effort)
        specs.append(spec)
        row = raw_row(i, text(start), typ, km, float(elapsed - 60), None, None,
                      None if effort is None else float(effort), None, gear, athlete_id=athlete)
        row["elapsed_time"] = float(elapsed)
        if km is not None and i % 13 == 0 and specs:
            row["distance_m"] = km * 1000 + 5
        rows.append(row)
        spec["distance_m"] = row["distance_m"]
    rows.append(dict(rows[3]))
    specs.append(dict(specs[3]))
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, rows))).cache()
    return f, specs


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 1), (20, 21)], "src long, dst long")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert comp == {5: 1, 3: 1, 9: 1, 1: 1, 20: 20, 21: 20}


def test_fitness_fatigue_recursion(sample):
    f, _ = sample
    rows = trends.fitness_fatigue_form(f).where("athlete_id = 2").orderBy("date_day").collect()
    fit = fat = 0.0
    for r in rows:
        assert r.form == pytest.approx(fit - fat, abs=1e-9)
        fit += (r.daily_load - fit) / 42
        fat += (r.daily_load - fat) / 7
        assert r.fitness == pytest.approx(fit, abs=1e-9) and r.fatigue == pytest.approx(fat, abs=1e-9)


def test_monotony_matches_population_std(sample):
    f, _ = sample
    loads = {(r.athlete_id, r.date_day): r.daily_load for r in trends.acute_chronic_load(f).collect()}
    for r in trends.training_monotony_strain(f).collect():
        week = [loads.get((r.athlete_id, r.week_start_date + timedelta(days=i)), 0) for i in range(7)]
        mean = sum(week) / 7
        sd = math.sqrt(sum((x - mean) ** 2 for x in week) / 7)
        assert r.weekly_load == sum(week)
        if sd < 1e-12:
            assert r.monotony is None
        else:
            assert r.monotony == pytest.approx(mean / sd, rel=1e-9)


def test_acute_chronic(sample):
    f, _ = sample
    rows = trends.acute_chronic_load(f).where("athlete_id = 1").orderBy("date_day").collect()
    loads = [r.daily_load for r in rows]
    for i, r in enumerate(rows):
        assert r.acute_load == sum(loads[max(0, i - 6): i + 1])
        assert r.chronic_load == sum(loads[max(0, i - 27): i + 1]) / 4


def test_leaderboard_two_stage_is_exact(spark):
    rows = []
    rnd = random.Random(3)
    for athlete in range(1, 300):
        for k in range(rnd.randrange(1, 3)):
            rows.append(raw_row(athlete * 10 + k, "Jan 5, 2024, 7:03:09 AM", "Run",
                                float(rnd.randrange(1, 40)), 1500.0, athlete_id=athlete))
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, rows)))
    totals = {}
    for r in rows:
        totals[r["athlete_id"]] = totals.get(r["athlete_id"], 0) + r["distance_km"]
    expect = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.athlete_id, r.run_distance_km) for r in
           trends.monthly_distance_leaderboard(f).orderBy("rank").collect()]
    assert got == [(a, round(d, 2)) for a, d in expect]


def test_stratified_sample_counts_and_repeatability(spark):
    rows = [raw_row(i, "Jan 5, 2024, 7:03:09 AM", t, 5.0, 1500.0)
            for i, t in enumerate(["Run"] * 950 + ["Ride"] * 149 + [None] * 3 + ["Swim"] * 251)]
    rows += [dict(rows[0]) for _ in range(50)]
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, rows))) \
        .withColumn("row_key", F.monotonically_increasing_id())
    f = f.cache()
    s1 = trends.stratified_sample(f, "row_key", seed=1)
    counts = {r.activity_type: r["count"] for r in s1.groupBy("activity_type").count().collect()}
    assert counts == {"Run": 10, "Ride": 1, None: 1, "Swim": 3}
    keys1 = sorted(r.row_key for r in s1.collect())
    assert len(set(keys1)) == len(keys1)
    assert keys1 == sorted(r.row_key for r in trends.stratified_sample(f, "row_key", seed=1).collect())
    assert keys1 != sorted(r.row_key for r in trends.stratified_sample(f, "row_key", seed=2).collect())


def test_approximations(sample):
    f, specs = sample
    est = {r.month_start_date: r.est_active_athletes for r in trends.approx_monthly_active_athletes(f).collect()}
    exact = {r.month_start_date: r.active_athletes for r in trends.monthly_active_athletes(f).collect()}
    assert est == {k: float(v) for k, v in exact.items()}
    for r in trends.approx_pace_quantiles(f).collect():
        assert r.p10 <= r.p50 <= r.p90


def test_rollup_levels_add_up(sample):
    f, _ = sample
    r = trends.activity_rollup(f)
    by_level = {lvl: r.where(F.col("grouping_level") == lvl).agg(F.sum("activity_count")).first()[0]
                for lvl in range(5)}
    assert len(set(by_level.values())) == 1
    assert r.where("grouping_level = 4").count() == 1


def test_personal_records_ties_to_earliest(spark):
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, [
        raw_row(5, "Jan 6, 2024, 7:03:09 AM", "Run", 10.0, 3000.0),
        raw_row(4, "Jan 5, 2024, 7:03:09 AM", "Run", 10.0, 3000.0),
        raw_row(6, "Jan 7, 2024, 7:03:09 AM", "Run", 4.0, 900.0)])))
    got = {r.record: (r.value, r.activity_id) for r in trends.personal_records(f).collect()}
    assert got["longest_run"] == (10.0, 4) and got["fastest_5k"] == (5.0, 4)
    assert got["fastest_10k"] == (5.0, 4) and "fastest_half" not in got


def test_percent_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for athlete in range(1, 400):
        km = float(rnd.choice([5, 10, 10, 12.5, rnd.randrange(1, 60)]))
        rows.append(raw_row(athlete, "Jan 5, 2024, 7:03:09 AM", "Run", km, 1500.0, athlete_id=athlete))
    rows.append(raw_row(999, "Feb 5, 2024, 7:03:09 AM", "Run", 3.0, 900.0, athlete_id=1))
    f = warehouse.activity_fact(staging.stage_activities(raw_frame(spark, rows)))
    got = {(r.month_start_date.month, r.athlete_id): r.percent_rank
           for r in trends.athlete_distance_percentiles(f, buckets=8).collect()}
    jan = {r["athlete_id"]: r["distance_km"] for r in rows if r["activity_id"] != 999}
    n = len(jan)
    for a, km in jan.items():
        smaller = sum(1 for v in jan.values() if v < km)
        assert got[(1, a)] == round(100 * smaller / (n - 1) + 1e-9, 2)
    assert got[(2, 1)] == 0.0


def _random_dated_fact(spark, seed, athletes=30, rows_per=6):
    rnd = random.Random(seed)
    rows, dates = [], {}
    rid = 1
    for athlete in range(1, athletes + 1):
        for _ in range(rnd.randint(1, rows_per)):
            day = datetime(2023, 1, 1) + timedelta(days=rnd.randrange(0, 500))
            rows.append(raw_row(rid, text(day.replace(hour=7)), "Run", 5.0, 1500.0, athlete_id=athlete))
            dates.setdefault(athlete, []).append(day.date())
            rid += 1
    # An undated row, which neither query counts.
    rows.append(raw_row(rid, None, "Run", 5.0, 1500.0, athlete_id=athletes + 1))
    return warehouse.activity_fact(staging.stage_activities(raw_frame(spark, rows))), dates


def test_inactive_athletes_matches_brute_force(spark):
    f, dates = _random_dated_fact(spark, 5)
    reference = max(max(d) for d in dates.values())
    want = {a: (max(d), (reference - max(d)).days) for a, d in dates.items()
            if (reference - max(d)).days > 60}
    got = {r.athlete_id: (r.last_activity_date, r.days_inactive)
           for r in trends.inactive_athletes(f).collect()}
    assert got == want and want


def test_cohort_retention_matches_brute_force(spark):
    f, dates = _random_dated_fact(spark, 9)
    def month(d):
        return d.year, d.month

    def index(m):
        return m[0] * 12 + m[1]

    active = {a: {month(x) for x in d} for a, d in dates.items()}
    cohort = {a: min(ms, key=index) for a, ms in active.items()}
    latest = max((m for ms in active.values() for m in ms), key=index)
    want = {}
    for c in set(cohort.values()):
        members = [a for a in cohort if cohort[a] == c]
        for k in range(index(latest) - index(c) + 1):
            hit = sum(1 for a in members if any(index(m) == index(c) + k for m in active[a]))
            want[(c, k)] = (len(members), hit, round(100 * hit / len(members) + 1e-9, 2))
    got = {((r.cohort_month.year, r.cohort_month.month), r.months_since):
           (r.cohort_size, r.active_athletes, r.retention_pct)
           for r in trends.cohort_retention(f).collect()}
    assert got == want
