"""Training reports over the fact table and the per-athlete calendar.

Every report is computed per ``athlete_id``.  Measures (over a group):
KM = sum of distance_km, HRS = sum of moving seconds / 3600,
ELEV = sum of elevation_gain_m, CAL = sum of calories, all exact decimals;
weighted pace = HRS * 60 / KM.  Figures are rounded half away from zero.

Aggregation always happens before a calendar join, so joins see at most one
row per athlete and period and the heavy work is partial aggregation.  The
rolling windows run on weekly rows (about 52 per athlete and year), never on
activity rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions import (
    date_key, exact, exact_sum, hours, iso_weekday, monday, month_start, r0, r2, ratio,
)
from paceline.operators.warehouse import calendar_days, calendar_months, calendar_weeks

def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _when(cond: Column, c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(cond, c)


def _km(cond: Column | None = None) -> Column:
    c = exact("distance_km")
    return F.sum(c if cond is None else F.when(cond, c))


def _secs(cond: Column | None = None) -> Column:
    c = F.col("moving_time_seconds").cast("long")
    return F.sum(c if cond is None else F.when(cond, c))


def _sum(col: str, cond: Column | None = None) -> Column:
    c = exact(col)
    return F.sum(c if cond is None else F.when(cond, c))


def _mean(col: str, cond: Column | None = None) -> Column:
    c = exact(col)
    c = c if cond is None else F.when(cond, c)
    return ratio(F.sum(c), F.count(c))


def _wpace(km: Column, secs: Column) -> Column:
    """Distance-weighted pace: seconds / (60 * km)."""
    return ratio(secs, km * 60)


# ---------------------------------------------------------------- headline totals

def _run_totals(runs: Column, by: list[str]) -> list[Column]:
    km, secs = _km(runs), _secs(runs)
    return [
        F.count_if(runs).alias("total_runs"),
        r2(km).alias("total_distance_km"),
        r0(_sum("elevation_gain_m", runs)).alias("total_elevation_gain_m"),
        r2(hours(secs)).alias("total_moving_time_hours"),
        r0(_sum("calories", runs)).alias("total_calories"),
        r2(_wpace(km, secs)).alias("avg_pace_min_per_km"),
        r2(exact(F.max(_when(runs, "distance_km")))).alias("longest_run_km"),
    ]


def run_kpis(fact: DataFrame) -> DataFrame:
    """Lifetime running totals per athlete; athletes without runs get a count of 0."""
    runs = F.col("is_run") == F.lit(True)
    return fact.groupBy("athlete_id").agg(*_run_totals(runs, ["athlete_id"]))


def club_run_kpis(fact: DataFrame) -> DataFrame:
    """Lifetime running totals over all athletes as one group: always one row."""
    runs = F.col("is_run") == F.lit(True)
    return fact.agg(*_run_totals(runs, []))


def _type_totals(longest_name: str) -> list[Column]:
    km, secs = _km(), _secs()
    return [
        F.count(F.lit(1)).alias("activity_count"),
        r2(km).alias("total_distance_km"),
        r0(_sum("elevation_gain_m")).alias("total_elevation_gain_m"),
        r2(hours(secs)).alias("total_moving_time_hours"),
        r0(_sum("calories")).alias("total_calories"),
        r2(_wpace(km, secs)).alias("avg_pace_min_per_km"),
        r2(exact(F.max("distance_km"))).alias(longest_name),
    ]


def kpis_by_activity_type(fact: DataFrame) -> DataFrame:
    """Lifetime totals per athlete and type over activities with positive distance.

    The NULL type is listed but, as a join key, matches no totals: its row
    shows zeros and NULL pace and longest.
    """
    agg = (fact.where(F.col("distance_km") > 0)
           .groupBy("athlete_id", "activity_type").agg(*_type_totals("longest_activity_km")))
    null_type = F.col("activity_type").isNull()
    zero_filled = ["activity_count", "total_distance_km", "total_elevation_gain_m",
                   "total_moving_time_hours", "total_calories"]
    out = []
    for c in agg.columns:
        if c in zero_filled:
            zero = F.lit(0).cast(agg.schema[c].dataType)
            out.append(F.when(null_type, zero).otherwise(_z(F.col(c)).cast(agg.schema[c].dataType)).alias(c))
        elif c in ("avg_pace_min_per_km", "longest_activity_km"):
            out.append(F.when(~null_type, F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return agg.select(*out)


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per athlete, month and type: totals for activities with positive distance."""
    return (fact.where(F.col("distance_km") > 0)
            .groupBy("athlete_id",
                     F.year("activity_date").alias("activity_year"),
                     month_start("activity_date").alias("month_start_date"),
                     "activity_type")
            .agg(*_type_totals("longest_activity_km")))


def activity_mix(fact: DataFrame) -> DataFrame:
    """Per athlete, month and type over all activities: count, distance, hours, calories."""
    agg = (fact.groupBy("athlete_id", month_start("activity_date").alias("month_start_date"),
                        "activity_type")
           .agg(F.count(F.lit(1)).alias("activity_count"),
                r2(_km()).alias("total_distance_km"),
                r2(hours(_secs())).alias("total_moving_time_hours"),
                r0(_sum("calories")).alias("total_calories")))
    return agg.select("athlete_id", date_key("month_start_date").alias("month_start_date_key"),
                      "month_start_date", "activity_type", "activity_count",
                      "total_distance_km", "total_moving_time_hours", "total_calories")


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Monthly totals per athlete with run, walk and strength splits."""
    run, walk = F.col("is_run") == F.lit(True), F.col("is_walk") == F.lit(True)
    strength = F.col("is_strength") == F.lit(True)
    agg = (fact.groupBy("athlete_id", month_start("activity_date").alias("month_start_date"))
           .agg(F.count(F.lit(1)).alias("activity_count"),
                F.count_if(run).alias("run_count"),
                F.count_if(walk).alias("walk_count"),
                F.count_if(strength).alias("strength_count"),
                r2(_km()).alias("total_distance_km"),
                r2(_km(run)).alias("run_distance_km"),
                r2(_km(walk)).alias("walk_distance_km"),
                r2(_sum("elevation_gain_m")).alias("total_elevation_gain_m"),
                r2(hours(_secs())).alias("total_moving_time_hours"),
                r0(_sum("calories")).alias("total_calories"),
                r2(_mean("pace_min_per_km", run)).alias("avg_run_pace_min_per_km"),
                r0(_mean("average_heart_rate", run)).alias("avg_run_heart_rate")))
    return agg.select("athlete_id", date_key("month_start_date").alias("month_start_date_key"),
                      "month_start_date", F.last_day("month_start_date").alias("month_end_date"),
                      *[c for c in agg.columns if c not in ("athlete_id", "month_start_date")])


def shoe_usage(fact: DataFrame) -> DataFrame:
    """Running totals and first and last use per gear, longest-used gear first."""
    gear = F.coalesce(F.col("activity_gear"), F.lit("Unknown")).alias("activity_gear")
    agg = (fact.where(F.col("is_run"))
           .groupBy("athlete_id", gear)
           .agg(F.count(F.lit(1)).alias("run_count"),
                F.min("activity_date").alias("first_run_date"),
                F.max("activity_date").alias("latest_run_date"),
                r2(_km()).alias("total_distance_km"),
                r2(_sum("elevation_gain_m")).alias("total_elevation_gain_m"),
                r2(hours(_secs())).alias("total_moving_time_hours"),
                r2(_mean("pace_min_per_km")).alias("avg_pace_min_per_km"),
                r0(_mean("average_heart_rate")).alias("avg_heart_rate"),
                r2(exact(F.max("distance_km"))).alias("longest_run_km")))
    return agg.orderBy("athlete_id", F.col("total_distance_km").desc_nulls_first())


# ---------------------------------------------------------------- weekly trends

def run_progression(fact: DataFrame) -> DataFrame:
    """Per athlete and week with runs: volume, pace, heart rate, terrain-adjusted pace,
    rolling 4- and 8-row means and week-on-week changes.

    The rolling means count weeks *with runs* (gaps are skipped) and average
    the already rounded weekly values.
    """
    km, secs = _km(), _secs()
    elev = _sum("elevation_gain_m")
    pace = _mean("pace_min_per_km")
    hr = _mean("average_heart_rate")
    # Sums by sums, divided once: a mean cut to 8 places could miss an exact half.
    count = lambda c: F.count(c).cast("decimal(8,0)")
    total = lambda c: _sum(c).cast("decimal(21,8)")
    hr_pace = ratio(total("average_heart_rate") * count("pace_min_per_km"), total("pace_min_per_km") * count("average_heart_rate"))
    climb = ratio(elev, km)
    tap = pace + ratio(climb, F.lit(100))
    # No sums to divide once here: means with more places, so that an exact half shows at the ninth place.
    mean = lambda c: F.try_divide(total(c), count(c))
    fine_tap = mean("pace_min_per_km") + F.try_divide(elev.cast("decimal(18,8)"), km.cast("decimal(18,8)") * 100)
    hr_tap = F.round(F.try_divide(mean("average_heart_rate").cast("decimal(18,12)"), fine_tap.cast("decimal(22,12)")), 9)
    weekly = (fact.where(F.col("is_run"))
              .groupBy("athlete_id", monday("activity_date").alias("week_start_date"))
              .agg(F.count(F.lit(1)).alias("run_count"),
                   F.round(km, 2).alias("km"),
                   F.round(hours(secs), 2).alias("hrs"),
                   F.round(elev, 2).alias("elev"),
                   F.round(_sum("calories"), 0).alias("cal"),
                   F.round(pace, 2).alias("pace"),
                   F.round(hr, 0).alias("hr"),
                   F.round(exact(F.max("distance_km")), 2).alias("longest"),
                   F.round(exact(F.max("elevation_gain_m")), 2).alias("climb_max"),
                   F.round(climb, 2).alias("climb"),
                   F.round(tap, 2).alias("tap"),
                   F.round(hr_pace, 2).alias("hr_pace"),
                   F.round(hr_tap, 2).alias("hr_tap")))
    order = Window.partitionBy("athlete_id").orderBy(F.col("week_start_date").asc_nulls_last())
    w4, w8 = order.rowsBetween(-3, 0), order.rowsBetween(-7, 0)

    def roll(c: str, w, places: int) -> Column:
        return F.round(F.avg(c).over(w), places).cast("double")

    def d(c: str) -> Column:
        return F.col(c).cast("double")

    return weekly.select(
        "athlete_id",
        date_key("week_start_date").alias("week_start_date_key"),
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        "run_count",
        d("km").alias("total_distance_km"),
        d("hrs").alias("total_moving_time_hours"),
        d("elev").alias("total_elevation_gain_m"),
        d("cal").alias("total_calories"),
        d("pace").alias("avg_pace_min_per_km"),
        d("hr").alias("avg_heart_rate"),
        d("longest").alias("longest_run_km"),
        d("climb_max").alias("biggest_climb_m"),
        d("climb").alias("elevation_gain_per_km"),
        d("tap").alias("terrain_adjusted_pace"),
        roll("pace", w4, 2).alias("rolling_4wk_avg_pace_min_per_km"),
        roll("pace", w8, 2).alias("rolling_8wk_avg_pace_min_per_km"),
        roll("hr", w4, 0).alias("rolling_4wk_avg_heart_rate"),
        roll("hr", w8, 0).alias("rolling_8wk_avg_heart_rate"),
        d("hr_pace").alias("heart_rate_to_pace_ratio"),
        d("hr_tap").alias("terrain_adjusted_hr_pace_ratio"),
        roll("hr_pace", w4, 2).alias("rolling_4wk_heart_rate_to_pace_ratio"),
        roll("hr_pace", w8, 2).alias("rolling_8wk_heart_rate_to_pace_ratio"),
        roll("hr_tap", w4, 2).alias("rolling_4wk_terrain_adjusted_hr_pace_ratio"),
        roll("hr_tap", w8, 2).alias("rolling_8wk_terrain_adjusted_hr_pace_ratio"),
        (F.col("pace") - F.lag("pace").over(order)).cast("double").alias("pace_change_vs_previous_week"),
        (F.col("hr") - F.lag("hr").over(order)).cast("double").alias("heart_rate_change_vs_previous_week"),
    )


def weekly_run_totals(fact: DataFrame) -> DataFrame:
    """Unrounded run measures per athlete and week (weeks with runs only)."""
    return (fact.where(F.col("is_run"))
            .groupBy("athlete_id", monday("activity_date").alias("week_start_date"))
            .agg(F.count(F.lit(1)).alias("run_count"),
                 _km().alias("km"),
                 hours(_secs()).alias("hrs"),
                 _sum("elevation_gain_m").alias("elev"),
                 _sum("calories").alias("cal"),
                 _mean("pace_min_per_km").alias("pace"),
                 _mean("average_heart_rate").alias("hr"),
                 exact(F.max("distance_km")).alias("longest"),
                 exact(F.max("elevation_gain_m")).alias("climb_max")))


def weekly_training(fact: DataFrame, stg: DataFrame | None = None) -> DataFrame:
    """Run volume for every calendar week of each athlete, rest weeks as zero,
    with trailing 4- and 8-week mean distance over calendar weeks."""
    weeks = calendar_weeks(fact if stg is None else stg)
    runs = weekly_run_totals(fact)
    j = weeks.join(runs, ["athlete_id", "week_start_date"], "left")
    order = Window.partitionBy("athlete_id").orderBy("week_start_date")
    km0 = _z(F.col("km"))
    return j.select(
        "athlete_id",
        date_key("week_start_date").alias("week_start_date_key"),
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        _z(F.col("run_count")).cast("long").alias("run_count"),
        r2(_z(F.col("km"))).alias("total_distance_km"),
        r2(_z(F.col("hrs"))).alias("total_moving_time_hours"),
        r2(_z(F.col("elev"))).alias("total_elevation_gain_m"),
        r2(ratio(F.col("elev"), F.col("km"))).alias("elevation_gain_per_km"),
        r0(_z(F.col("cal"))).alias("total_calories"),
        r2(F.col("pace")).alias("avg_pace_min_per_km"),
        r0(F.col("hr")).alias("avg_heart_rate"),
        r2(F.col("longest")).alias("longest_run_km"),
        r2(F.col("climb_max")).alias("biggest_climb_m"),
        r2(F.avg(km0).over(order.rowsBetween(-3, 0))).alias("rolling_4wk_distance_km"),
        r2(F.avg(km0).over(order.rowsBetween(-7, 0))).alias("rolling_8wk_distance_km"),
    )


# ---------------------------------------------------------------- zero-filled grids

def _grid_totals(period: str, with_effort: bool) -> list[Column]:
    km, secs = _km(), _secs()
    cols = [
        F.count(F.lit(1)).alias("activity_count"),
        km.alias("km"),
        _sum("elevation_gain_m").alias("elev"),
        secs.alias("secs"),
        _sum("calories").alias("cal"),
    ]
    if with_effort:
        cols.append(F.sum(_z(F.col("relative_effort")).cast("long")).alias("effort"))
    return cols


def _type_grid(fact: DataFrame, periods: DataFrame, period_col: str, fact_period: Column,
               with_effort: bool) -> DataFrame:
    moving = fact.where(F.col("distance_km") > 0)
    types = moving.select("athlete_id", "activity_type").distinct()
    agg = (moving.groupBy("athlete_id", fact_period.alias(period_col), "activity_type")
           .agg(*_grid_totals(period_col, with_effort)))
    grid = periods.join(types, "athlete_id")
    return grid.join(agg, ["athlete_id", period_col, "activity_type"], "left")


def weekly_activity(fact: DataFrame, stg: DataFrame | None = None) -> DataFrame:
    """Every calendar week x every type the athlete has (distance > 0), zero-filled."""
    j = _type_grid(fact, calendar_weeks(fact if stg is None else stg), "week_start_date",
                   monday("activity_date"), with_effort=False)
    return j.select(
        "athlete_id",
        date_key("week_start_date").alias("week_start_date_key"),
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        "activity_type",
        _z(F.col("activity_count")).cast("long").alias("activity_count"),
        r2(_z(F.col("km"))).alias("total_distance_km"),
        r2(_z(F.col("elev"))).alias("total_elevation_gain_m"),
        r2(_z(hours(F.col("secs")))).alias("total_moving_time_hours"),
        r0(_z(F.col("cal"))).alias("total_calories"),
        r2(_wpace(F.col("km"), F.col("secs"))).alias("avg_pace_min_per_km"),
    )


def monthly_activity(fact: DataFrame, stg: DataFrame | None = None) -> DataFrame:
    """Every calendar month x every type the athlete has (distance > 0), zero-filled."""
    j = _type_grid(fact, calendar_months(fact if stg is None else stg), "month_start_date",
                   month_start("activity_date"), with_effort=True)
    return j.select(
        "athlete_id",
        date_key("month_start_date").alias("month_start_date_key"),
        "month_start_date",
        F.last_day("month_start_date").alias("month_end_date"),
        "activity_type",
        _z(F.col("activity_count")).cast("long").alias("activity_count"),
        r2(_z(F.col("km"))).alias("total_distance_km"),
        r2(_z(F.col("elev"))).alias("total_elevation_gain_m"),
        r2(_z(hours(F.col("secs")))).alias("total_moving_time_hours"),
        r0(_z(F.col("cal"))).alias("total_calories"),
        _z(F.col("effort")).cast("long").alias("total_relative_effort"),
        r2(_wpace(F.col("km"), F.col("secs"))).alias("avg_pace_min_per_km"),
    )


def weekly_activity_dashboard(weekly: DataFrame) -> DataFrame:
    """The weekly grid with the year and month of each week's Monday."""
    return weekly.withColumns({
        "activity_year": F.year("week_start_date"),
        "activity_month_number": F.month("week_start_date"),
    })


def monthly_activity_dashboard(monthly: DataFrame) -> DataFrame:
    """The monthly grid with year, month number and a 'Jan 2025' label."""
    return monthly.select(
        "athlete_id", "month_start_date_key", "month_start_date", "month_end_date",
        "activity_type", "activity_count", "total_distance_km", "total_elevation_gain_m",
        "total_moving_time_hours", "total_calories", "avg_pace_min_per_km",
        F.year("month_start_date").alias("activity_year"),
        F.month("month_start_date").alias("activity_month_number"),
        F.date_format("month_start_date", "MMM yyyy").alias("month_label"),
        "total_relative_effort",
    )


# ---------------------------------------------------------------- per-activity labels

def weekly_analysis(fact: DataFrame) -> DataFrame:
    """Every activity with period labels and its week's rank among the athlete's
    active weeks of the same month.

    The rank is computed on the distinct (athlete, month, week) rows, which
    are bounded by the calendar, and joined back to the activities.
    """
    d = F.col("activity_date")
    rows = fact.withColumns({
        "activity_year": F.year(d),
        "activity_month_number": F.month(d),
        "week_start_date": monday(d),
    })
    keys = ["athlete_id", "activity_year", "activity_month_number", "week_start_date"]
    weeks = rows.select(*keys).distinct()
    ranked = weeks.withColumn(
        "week_of_month",
        F.dense_rank().over(Window.partitionBy("athlete_id", "activity_year", "activity_month_number")
                            .orderBy(F.col("week_start_date").asc_nulls_last())).cast("long"))
    r = ranked.select(*[F.col(k).alias(f"_{k}") for k in keys], "week_of_month")
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(r[f"_{k}"])
        cond = c if cond is None else cond & c
    j = rows.join(r, cond, "left")
    return j.select(
        "athlete_id", "activity_id", "activity_name", "activity_type", "activity_description",
        "activity_date", "activity_datetime",
        F.trunc(d, "year").alias("year_start_date"),
        month_start(d).alias("month_start_date"),
        "week_start_date",
        F.date_add("week_start_date", 6).alias("week_end_date"),
        "week_of_month",
        F.date_format("week_start_date", "MMM dd").alias("week_label"),
        "activity_year", "activity_month_number",
        F.weekofyear(d).alias("activity_week_number"),
        iso_weekday(d).alias("activity_day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        iso_weekday(d).isin(6, 7).alias("is_weekend"),
        "distance_km", "moving_time_seconds", "moving_time_hours", "elevation_gain_m",
        "pace_min_per_km", "relative_effort", "calories", "average_heart_rate", "max_heart_rate",
        "activity_gear", "is_run", "is_walk", "is_strength",
    )


# ---------------------------------------------------------------- heatmaps

#: Upper bounds of daily effort buckets 1..4 (0 is its own bucket, above is 5).
DAILY_EFFORT_BOUNDS = [10, 40, 90, 150]
#: Upper bounds of monthly effort buckets 1..4.
MONTHLY_EFFORT_BOUNDS = [100, 300, 600, 1000]
#: Activity types shown on the heatmap.
HEATMAP_TYPES = ["Run", "Walk"]


def effort_bucket(effort: Column, bounds: list[int]) -> Column:
    """0 for no effort, then 1..4 up to each bound (inclusive), 5 above."""
    b = F.when(effort == 0, F.lit(0))
    for i, bound in enumerate(bounds, start=1):
        b = b.when(effort <= bound, F.lit(i))
    return b.otherwise(F.lit(len(bounds) + 1))


def activity_heatmap(fact: DataFrame, stg: DataFrame | None = None) -> DataFrame:
    """Daily run and walk totals for every calendar day; a day with neither gets
    one 'No Activity' row."""
    days = calendar_days(fact if stg is None else stg).withColumnRenamed("date_day", "activity_date")
    daily = (fact.where(F.col("activity_type").isin(*HEATMAP_TYPES))
             .groupBy("athlete_id", "activity_date", "activity_type")
             .agg(F.count(F.lit(1)).alias("n"), _km().alias("km"), _secs().alias("secs"),
                  _sum("elevation_gain_m").alias("elev"), _sum("calories").alias("cal"),
                  F.sum(_z(F.col("relative_effort")).cast("long")).alias("effort")))
    j = days.join(daily, ["athlete_id", "activity_date"], "left")
    d = F.col("activity_date")
    effort = _z(F.col("effort")).cast("long")
    return j.select(
        "athlete_id", "activity_date",
        F.year(d).alias("activity_year"),
        F.month(d).alias("activity_month_number"),
        F.weekofyear(d).alias("activity_week_number"),
        iso_weekday(d).alias("activity_day_of_week_number"),
        F.date_format(d, "EEEE").alias("activity_day_name"),
        F.coalesce(F.col("activity_type"), F.lit("No Activity")).alias("activity_type"),
        _z(F.col("n")).cast("long").alias("activity_count"),
        r2(_z(F.col("km"))).alias("total_distance_km"),
        r2(_z(hours(F.col("secs")))).alias("total_moving_time_hours"),
        r0(_z(F.col("elev"))).alias("total_elevation_gain_m"),
        r0(_z(F.col("cal"))).alias("total_calories"),
        effort.alias("total_relative_effort"),
        monday(d).alias("week_start_date"),
        F.concat(F.year(d).cast("string"), F.lit("-"),
                 F.lpad(F.weekofyear(d).cast("string"), 2, "0")).alias("year_week"),
        effort_bucket(effort, DAILY_EFFORT_BOUNDS).alias("effort_bucket"),
    )


def monthly_heatmap(heatmap: DataFrame) -> DataFrame:
    """Monthly roll-up of the daily heatmap's rounded rows, ordered by month."""
    agg = (heatmap.groupBy("athlete_id", "activity_year", "activity_month_number")
           .agg(F.sum("activity_count").alias("activity_count"),
                F.sum(exact("total_distance_km")).alias("km"),
                F.sum("total_relative_effort").alias("total_relative_effort")))
    start = F.make_date("activity_year", "activity_month_number", F.lit(1))
    return agg.select(
        "athlete_id", "activity_year", "activity_month_number",
        start.alias("month_start_date"),
        F.date_format(start, "MMMM").alias("month_label"),
        F.col("activity_count").cast("long").alias("activity_count"),
        F.col("km").cast("double").alias("total_distance_km"),
        F.col("total_relative_effort").cast("long").alias("total_relative_effort"),
        effort_bucket(F.col("total_relative_effort"), MONTHLY_EFFORT_BOUNDS).alias("effort_bucket"),
    ).orderBy("athlete_id", "activity_year", "activity_month_number")
