"""Training-load models, records, rankings, cohorts, rollups and sketches.

Per-athlete windows here run over daily, weekly or monthly aggregates whose
size is bounded by the calendar, never over raw activity rows.  Rankings
across all athletes use a two-stage top-k; approximate figures use
mergeable sketches, so they aggregate partially before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.functions import exact, hours, iso_weekday, month_start, r2, ratio
from paceline.operators.warehouse import calendar_days, calendar_months, calendar_weeks


def _km(cond: Column | None = None) -> Column:
    c = exact("distance_km")
    return F.sum(c if cond is None else F.when(cond, c))


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("activity_date").isNotNull())


def _is_run() -> Column:
    return F.col("is_run") == F.lit(True)


# ---------------------------------------------------------------- habits and mixes

def start_time_punchcard(fact: DataFrame) -> DataFrame:
    """Activity counts per athlete by ISO weekday and start hour."""
    rows = fact.where(F.col("activity_datetime").isNotNull())
    return (rows.groupBy("athlete_id",
                         iso_weekday(F.to_date("activity_datetime")).alias("day_of_week"),
                         F.hour("activity_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 r2(hours(F.sum(F.col("moving_time_seconds").cast("long"))))
                 .alias("total_moving_time_hours")))


def distance_histogram(fact: DataFrame) -> DataFrame:
    """Activities per type in one-kilometre distance bins."""
    return (fact.where(F.col("distance_km") > 0)
            .groupBy("activity_type", F.floor("distance_km").cast("int").alias("bin_start_km"))
            .agg(F.count(F.lit(1)).alias("activity_count"),
                 F.count_distinct("athlete_id").alias("athletes")))


def commute_summary(fact: DataFrame) -> DataFrame:
    """Monthly commute count, distance and share per athlete."""
    commute = F.col("is_commute") == F.lit(True)
    agg = (_dated(fact).groupBy("athlete_id", month_start("activity_date").alias("month_start_date"))
           .agg(F.count(F.lit(1)).alias("activity_count"),
                F.count_if(commute).alias("commute_count"),
                _km(commute).alias("ckm")))
    return agg.select("athlete_id", "month_start_date", "activity_count", "commute_count",
                      r2(F.coalesce(F.col("ckm"), F.lit(0))).alias("commute_distance_km"),
                      r2(ratio(F.col("commute_count") * 100, F.col("activity_count")))
                      .alias("commute_share_pct"))


def monthly_active_athletes(fact: DataFrame) -> DataFrame:
    """Distinct active athletes, activities and runners per calendar month."""
    athletes = _dated(fact).groupBy(month_start("activity_date").alias("month_start_date"), "athlete_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or(_is_run()), F.lit(False)).alias("runs"))
    return athletes.groupBy("month_start_date").agg(
        F.count("athlete_id").alias("active_athletes"), F.sum("n").alias("activity_count"),
        F.count(F.when(F.col("runs"), F.col("athlete_id"))).alias("runners"))


#: Sketch size of the active-athlete estimate: 2^14 registers, about 0.8%
#: relative standard error, and exact counting while a month is small.
HLL_LG_CONFIG_K = 14


def approx_monthly_active_athletes(fact: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct active athletes per month from a mergeable HLL sketch."""
    return (_dated(fact).groupBy(month_start("activity_date").alias("month_start_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", lg_config_k))
                 .cast("double").alias("est_active_athletes"),
                 F.count(F.lit(1)).alias("activity_count")))


#: Accuracy of the quantile sketch: rank error at most 1/10000 of the group.
QUANTILE_ACCURACY = 10000


def approx_pace_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile pace per activity type."""
    q = F.percentile_approx("pace_min_per_km", [0.1, 0.5, 0.9], accuracy)
    return (fact.where(F.col("pace_min_per_km").isNotNull())
            .groupBy("activity_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("activity_type", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def activity_rollup(fact: DataFrame) -> DataFrame:
    """Counts, distance and hours at athlete-year-month-type, month, year, athlete
    and grand-total levels in one result."""
    rows = _dated(fact).withColumns({"activity_year": F.year("activity_date"),
                                     "activity_month_number": F.month("activity_date")})
    levels = ["athlete_id", "activity_year", "activity_month_number", "activity_type"]
    finest = rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), _km().alias("km"),
                                       F.sum(F.col("moving_time_seconds").cast("long")).alias("secs"))
    agg = (finest.rollup(*levels)
           .agg(F.bit_count(F.grouping_id()).cast("int").alias("grouping_level"),
                F.sum("n").alias("activity_count"),
                r2(F.sum("km")).alias("total_distance_km"),
                r2(hours(F.sum("secs")))
                .alias("total_moving_time_hours")))
    return agg.select("grouping_level", "athlete_id", "activity_year", "activity_month_number",
                      "activity_type", "activity_count", "total_distance_km",
                      "total_moving_time_hours")


# ---------------------------------------------------------------- cohorts and activity

def _scalar(fact: DataFrame, expr: Column) -> Column:
    """A scalar over the whole dated fact, as a subquery Spark evaluates once
    (a partial aggregate per task, then one value) and inlines as a constant."""
    return _dated(fact).agg(expr).scalar()


def inactive_athletes(fact: DataFrame, days: int = 60) -> DataFrame:
    """Athletes whose last activity is more than ``days`` older than anyone's latest."""
    last = _dated(fact).groupBy("athlete_id").agg(F.max("activity_date").alias("last_activity_date"))
    reference_date = _scalar(fact, F.max("activity_date"))
    j = last.withColumn("days_inactive", F.datediff(reference_date, F.col("last_activity_date")))
    return j.where(F.col("days_inactive") > days).select(
        "athlete_id", "last_activity_date", "days_inactive")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-activity-month cohort active k months later."""
    active = _dated(fact).select("athlete_id", month_start("activity_date").alias("month")).distinct()
    cohorts = active.groupBy("athlete_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "athlete_id").groupBy("cohort_month", k.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_athletes")))
    latest_month = _scalar(fact, F.max(month_start("activity_date")))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(latest_month, F.col("cohort_month")).cast("int")))
        .alias("months_since"))
    j = grid.join(counts, ["cohort_month", "months_since"], "left")
    act = F.coalesce(F.col("active_athletes"), F.lit(0)).cast("long")
    return j.select("cohort_month", "months_since", "cohort_size", act.alias("active_athletes"),
                    r2(ratio(act * 100, F.col("cohort_size"))).alias("retention_pct"))


# ---------------------------------------------------------------- calendar accumulations

def _daily_runs(fact: DataFrame) -> DataFrame:
    return (_dated(fact).where(_is_run()).groupBy("athlete_id", F.col("activity_date").alias("date_day"))
            .agg(_km().alias("km"), F.count(F.lit(1)).alias("n")))


def year_to_date_distance(fact: DataFrame) -> DataFrame:
    """Run distance and count accumulated from 1 January to each calendar day."""
    days = calendar_days(fact).join(_daily_runs(fact), ["athlete_id", "date_day"], "left")
    w = Window.partitionBy("athlete_id", F.year("date_day")).orderBy("date_day") \
        .rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(30,8)")
    return days.select(
        "athlete_id", "date_day", F.year("date_day").alias("year"),
        r2(F.coalesce(F.sum(F.coalesce("km", zero)).over(w), zero)).alias("ytd_run_distance_km"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("ytd_run_count"))


def year_over_year_monthly(fact: DataFrame) -> DataFrame:
    """Each calendar month's run distance beside the same month a year earlier."""
    monthly = (_dated(fact).where(_is_run())
               .groupBy("athlete_id", month_start("activity_date").alias("month_start_date"))
               .agg(_km().alias("km"), F.count(F.lit(1)).alias("n")))
    months = calendar_months(fact).join(monthly, ["athlete_id", "month_start_date"], "left")
    zero = F.lit(0).cast("decimal(30,8)")
    months = months.withColumn("km0", F.coalesce(F.col("km"), zero))
    order = Window.partitionBy("athlete_id").orderBy("month_start_date")
    prior = F.lag("km0", 12).over(order)
    return months.select(
        "athlete_id", F.year("month_start_date").alias("activity_year"),
        F.month("month_start_date").alias("activity_month_number"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("run_count"),
        r2(F.col("km0")).alias("run_distance_km"),
        r2(prior).alias("prior_year_run_distance_km"),
        r2(ratio((F.col("km0") - prior) * 100, F.when(prior != 0, prior))).alias("change_pct"))


def _daily_load(fact: DataFrame) -> DataFrame:
    """Sum of relative effort per athlete and calendar day, 0 on rest days."""
    loads = (_dated(fact).groupBy("athlete_id", F.col("activity_date").alias("date_day"))
             .agg(F.sum(F.coalesce(F.col("relative_effort"), F.lit(0)).cast("long")).alias("load")))
    days = calendar_days(fact).join(loads, ["athlete_id", "date_day"], "left")
    return days.withColumn("daily_load", F.coalesce(F.col("load"), F.lit(0)).cast("long")).drop("load")


def acute_chronic_load(fact: DataFrame) -> DataFrame:
    """7-day acute and 28-day chronic load (as a weekly mean) and their ratio."""
    order = Window.partitionBy("athlete_id").orderBy("date_day")
    daily = _daily_load(fact)
    acute = F.sum("daily_load").over(order.rowsBetween(-6, 0))
    chronic28 = F.sum("daily_load").over(order.rowsBetween(-27, 0))
    out = daily.select("athlete_id", "date_day", "daily_load", acute.alias("acute_load"),
                       chronic28.alias("c28"))
    return out.select("athlete_id", "date_day", "daily_load", F.col("acute_load").cast("long"),
                      (F.col("c28") / 4).cast("double").alias("chronic_load"),
                      r2(ratio(F.col("acute_load") * 4, F.col("c28"))).alias("acwr"))


#: Time constants, in days, of fitness and fatigue.
FITNESS_DAYS, FATIGUE_DAYS = 42, 7


def _fitness_fatigue(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        pdf = pdf.sort_values("date_day")
        fit = fat = 0.0
        fits, fats, forms = [], [], []
        for load in pdf["daily_load"].tolist():
            forms.append(fit - fat)
            fit = fit + (load - fit) / FITNESS_DAYS
            fat = fat + (load - fat) / FATIGUE_DAYS
            fits.append(fit)
            fats.append(fat)
        yield pdf.assign(fitness=fits, fatigue=fats, form=forms)


def fitness_fatigue_form(fact: DataFrame) -> DataFrame:
    """Exponentially weighted fitness (42 days), fatigue (7 days) and form per day.

    The recursion runs per athlete over its calendar days (bounded by the
    calendar, a few thousand rows) in ``applyInPandas``.
    """
    schema = T.StructType([
        T.StructField("athlete_id", T.LongType()), T.StructField("date_day", T.DateType()),
        T.StructField("daily_load", T.LongType()), T.StructField("fitness", T.DoubleType()),
        T.StructField("fatigue", T.DoubleType()), T.StructField("form", T.DoubleType())])

    def per_athlete(pdf: pd.DataFrame) -> pd.DataFrame:
        return next(_fitness_fatigue(iter([pdf])))

    return _daily_load(fact).groupBy("athlete_id").applyInPandas(per_athlete, schema)


def training_monotony_strain(fact: DataFrame) -> DataFrame:
    """Weekly load, monotony (mean over population spread of 7 daily loads) and strain.

    Computed exactly from the sum and the sum of squares of the week's loads:
    monotony = S / sqrt(7 * Q - S^2), undefined when all seven loads are equal.
    """
    loads = (_dated(fact).groupBy("athlete_id", F.col("activity_date").alias("date_day"))
             .agg(F.sum(F.coalesce(F.col("relative_effort"), F.lit(0)).cast("long")).alias("load")))
    weekly = loads.groupBy("athlete_id", F.trunc("date_day", "week").alias("week_start_date")) \
        .agg(F.sum("load").alias("s"), F.sum(F.col("load") * F.col("load")).alias("q"))
    weeks = calendar_weeks(fact).join(weekly, ["athlete_id", "week_start_date"], "left")
    s = F.coalesce(F.col("s"), F.lit(0)).cast("long")
    q = F.coalesce(F.col("q"), F.lit(0)).cast("long")
    spread = q * 7 - s * s
    monotony = F.when(spread > 0, s.cast("double") / F.sqrt(spread.cast("double")))
    return weeks.select("athlete_id", "week_start_date", s.alias("weekly_load"),
                        monotony.alias("monotony"), (s * monotony).alias("strain"))


def weekly_ramp_flags(fact: DataFrame) -> DataFrame:
    """Calendar weeks whose run distance rose over 10% above the previous 4 weeks' mean."""
    weekly = (fact.where(_is_run()).groupBy("athlete_id", F.trunc("activity_date", "week").alias("week_start_date"))
              .agg(_km().alias("km")))
    weeks = calendar_weeks(fact).join(weekly, ["athlete_id", "week_start_date"], "left")
    zero = F.lit(0).cast("decimal(30,8)")
    km = F.coalesce(F.col("km"), zero)
    order = Window.partitionBy("athlete_id").orderBy("week_start_date")
    weeks = weeks.withColumn("km0", km).withColumn("prior", F.avg("km0").over(order.rowsBetween(-4, -1)))
    ramp = r2(ratio((F.col("km0") - F.col("prior")) * 100, F.when(F.col("prior") != 0, F.col("prior"))))
    return weeks.select("athlete_id", "week_start_date", r2(F.col("km0")).alias("total_distance_km"),
                        r2(F.col("prior")).alias("prior_4wk_mean_km"), ramp.alias("ramp_pct"),
                        F.coalesce(ramp > 10, F.lit(False)).alias("is_ramp_over_10pct"))


def pace_trend_slope(fact: DataFrame) -> DataFrame:
    """Least-squares trend of run pace over days of the year, per athlete and year."""
    runs = _dated(fact).where(_is_run() & F.col("pace_min_per_km").isNotNull())
    x = F.datediff("activity_date", F.trunc("activity_date", "year")).cast("double")
    y = F.col("pace_min_per_km")
    return (runs.groupBy("athlete_id", F.year("activity_date").alias("activity_year"))
            .agg(F.count(F.lit(1)).alias("run_count"), F.regr_slope(y, x).alias("slope"),
                 F.regr_intercept(y, x).alias("intercept")))


# ---------------------------------------------------------------- records and rankings

#: Race distances (km) for fastest-pace records and finish-time predictions.
RACE_DISTANCES_KM = [("fastest_5k", 5.0), ("fastest_10k", 10.0), ("fastest_half", 21.0975),
                     ("fastest_marathon", 42.195)]
#: Exponent of the distance-power rule: time scales with distance^1.06.
RIEGEL_EXPONENT = 1.06


def _earliest_first() -> Column:
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    return F.coalesce(F.col("activity_datetime"), far)


def personal_records(fact: DataFrame) -> DataFrame:
    """Longest run, biggest climb and fastest pace at race distances per athlete.

    Each record is a ``min_by`` aggregate (ties to the earliest start, then
    the smallest id), so it combines partially before any shuffle.
    """
    runs = fact.where(_is_run())
    tie = [_earliest_first(), F.col("activity_id")]

    def best(name: str, value: Column, order: Column, cond: Column | None = None) -> Column:
        ok = value.isNotNull() if cond is None else (value.isNotNull() & cond)
        payload = F.struct(F.lit(name).alias("record"), value.cast("double").alias("value"),
                           F.col("activity_id"), F.col("activity_date"))
        return F.min_by(payload, F.when(ok, F.struct(order, *tie))).alias(name)

    aggs = [best("longest_run", F.col("distance_km"), -F.col("distance_km")),
            best("biggest_climb", F.col("elevation_gain_m"), -F.col("elevation_gain_m"))]
    for name, km in RACE_DISTANCES_KM:
        aggs.append(best(name, F.col("pace_min_per_km"), F.col("pace_min_per_km"),
                         F.col("distance_km") >= km))
    names = ["longest_run", "biggest_climb"] + [n for n, _ in RACE_DISTANCES_KM]
    agg = runs.groupBy("athlete_id").agg(*aggs)
    return (agg.select("athlete_id", F.explode(F.array(*[F.col(n) for n in names])).alias("r"))
            .where(F.col("r").isNotNull())
            .select("athlete_id", "r.record", "r.value", "r.activity_id", "r.activity_date"))


#: Runs used for predictions: at least this long, within this many days of
#: the athlete's latest activity (the latest day included).
PREDICTION_MIN_KM, PREDICTION_WINDOW_DAYS = 3.0, 365


def race_time_predictions(fact: DataFrame) -> DataFrame:
    """Best predicted finish time per race distance from the past year's runs."""
    latest = _dated(fact).groupBy("athlete_id").agg(F.max("activity_date").alias("latest"))
    runs = (fact.where(_is_run() & (F.col("distance_km") >= PREDICTION_MIN_KM)
                       & F.col("moving_time_seconds").isNotNull())
            .join(latest, "athlete_id")
            .where((F.col("activity_date") <= F.col("latest"))
                   & (F.datediff("latest", "activity_date") < PREDICTION_WINDOW_DAYS)))
    targets = F.explode(F.array(*[F.lit(km) for _, km in RACE_DISTANCES_KM])).alias("target_km")
    pred = (F.col("moving_time_seconds").cast("double")
            * F.pow(F.col("target_km") / F.col("distance_km"), F.lit(RIEGEL_EXPONENT)))
    rows = runs.select("athlete_id", "activity_id", "activity_datetime", "distance_km",
                       "moving_time_seconds", targets).withColumn("pred", pred)
    return (rows.groupBy("athlete_id", "target_km")
            .agg(F.min_by(F.struct("pred", "activity_id"),
                          F.struct("pred", _earliest_first(), "activity_id")).alias("b"))
            .select("athlete_id", "target_km", F.col("b.pred").alias("predicted_seconds"),
                    F.col("b.activity_id").alias("source_activity_id")))


def best_weeks(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each athlete's ``k`` biggest running weeks by distance."""
    zero = F.lit(0).cast("decimal(20,8)")
    weekly = (_dated(fact).where(_is_run())
              .groupBy("athlete_id", F.trunc("activity_date", "week").alias("week_start_date"))
              .agg(F.sum(F.coalesce(exact("distance_km"), zero)).alias("km"),
                   F.count(F.lit(1)).alias("run_count")))
    order = Window.partitionBy("athlete_id").orderBy(F.col("km").desc(), "week_start_date")
    return (weekly.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("athlete_id", "rank", "week_start_date", r2(F.col("km")).alias("total_distance_km"),
                    "run_count"))


def _monthly_run_distance(fact: DataFrame) -> DataFrame:
    return (_dated(fact).where(_is_run())
            .groupBy(month_start("activity_date").alias("month_start_date"), "athlete_id")
            .agg(_km().alias("km"), F.count(F.lit(1)).alias("run_count")))


#: Number of hash slices each month is split into for the first top-k stage.
TOPK_SLICES = 64


def monthly_distance_leaderboard(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` athletes by run distance per month.

    Two stages keep every sort small: the top ``k`` within each (month, hash
    slice of athletes), then the top ``k`` of those candidates per month.
    The overall top ``k`` is always among the slice winners, so this is exact.
    """
    per = _monthly_run_distance(fact).where(F.col("km") > 0)
    order = [F.col("km").desc(), F.col("athlete_id")]
    sliced = per.withColumn("slice", F.pmod(F.xxhash64("athlete_id"), F.lit(TOPK_SLICES)))
    local = sliced.withColumn("r", F.row_number().over(
        Window.partitionBy("month_start_date", "slice").orderBy(*order))).where(F.col("r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("month_start_date").orderBy(*order)).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month_start_date", "rank", "athlete_id",
                         r2(F.col("km")).alias("run_distance_km"), "run_count")


#: Value buckets per month used to rank athletes without sorting a whole month.
RANK_BUCKETS = 64


def athlete_distance_percentiles(fact: DataFrame, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Percent rank of each athlete's monthly run distance among that month's runners.

    Exact, without ranking a whole month in one task: approximate quantiles
    give each month ``buckets`` value ranges; an athlete's count of smaller
    distances is the count in lower ranges (a running sum over at most
    ``buckets`` rows per month) plus the count of smaller distances in its
    own range.  Within a range only distinct distances are ordered, so a
    distance shared by many athletes is one row of that sort, not many.
    """
    zero = F.lit(0).cast("decimal(20,8)")
    per = (_dated(fact).where(_is_run())
           .groupBy(month_start("activity_date").alias("month_start_date"), "athlete_id")
           .agg(F.sum(F.coalesce(exact("distance_km"), zero)).alias("km")))
    probs = [i / buckets for i in range(1, buckets)]
    # One row per month with buckets - 1 edges: bounded by the calendar, not the data.
    edges = per.groupBy("month_start_date").agg(
        F.percentile_approx("km", probs, 10000).alias("edges"), F.count(F.lit(1)).alias("n"))
    j = per.join(F.broadcast(edges), "month_start_date")
    j = j.withColumn("bucket", F.size(F.filter("edges", lambda e: e < F.col("km"))))
    values = j.groupBy("month_start_date", "bucket", "km").agg(F.count(F.lit(1)).alias("cnt"))
    values = values.withColumn("smaller_in_bucket", F.coalesce(F.sum("cnt").over(
        Window.partitionBy("month_start_date", "bucket").orderBy("km")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = values.groupBy("month_start_date", "bucket").agg(F.sum("cnt").alias("cnt"))
    counts = counts.withColumn("below", F.coalesce(F.sum("cnt").over(
        Window.partitionBy("month_start_date").orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = values.join(counts.select("month_start_date", "bucket", "below"),
                        ["month_start_date", "bucket"])
    ranks = ranks.select("month_start_date", "bucket", "km",
                         (F.col("below") + F.col("smaller_in_bucket")).alias("smaller"))
    j = j.join(ranks, ["month_start_date", "bucket", "km"])
    pr = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(r2(ratio(F.col("smaller") * 100, F.col("n") - 1)))
    return j.select("month_start_date", "athlete_id", r2(F.col("km")).alias("run_distance_km"),
                    pr.alias("percent_rank"))


# ---------------------------------------------------------------- sampling

#: Buckets of the sampling key used to find each stratum's cut-off.
SAMPLE_BUCKETS = 1 << 14


def stratified_sample(fact: DataFrame, row_key: str, seed: int, fraction: float = 0.01) -> DataFrame:
    """Exactly max(1, round(n * fraction)) rows of every activity-type stratum,
    drawn uniformly without replacement by a seeded hash of each row's key.

    The k smallest hash values per stratum are found without ranking a
    whole stratum: counts per (stratum, hash bucket) locate the bucket where
    the k-th value lies; rows below it are taken whole and only that one
    bucket (about n / 16384 rows) is ranked.
    """
    key = F.pmod(F.xxhash64(F.lit(seed), F.col(row_key)), F.lit(1 << 62))
    rows = fact.withColumns({"_u": key, "_b": (key / F.lit(1 << 48)).cast("long")})
    strata = ["activity_type"]
    counts = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*strata).orderBy("_b")
    counts = counts.withColumns({
        "before": F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "n": F.sum("cnt").over(Window.partitionBy(*strata))})
    want = F.greatest(F.lit(1), F.round(F.col("n") * F.lit(fraction), 0).cast("long"))
    cut = (counts.withColumn("k", want)
           .where((F.col("before") < F.col("k")) & (F.col("before") + F.col("cnt") >= F.col("k")))
           .select(F.col("activity_type").alias("_stratum"), F.col("_b").alias("cut_bucket"),
                   (F.col("k") - F.col("before")).alias("need")))
    j = rows.join(cut, F.col("activity_type").eqNullSafe(F.col("_stratum"))).drop("_stratum")
    below = j.where(F.col("_b") < F.col("cut_bucket"))
    edge = j.where(F.col("_b") == F.col("cut_bucket"))
    edge = edge.withColumn("_r", F.row_number().over(
        Window.partitionBy(*strata).orderBy("_u"))).where(F.col("_r") <= F.col("need")).drop("_r")
    return below.unionByName(edge).drop("_u", "_b", "cut_bucket", "need")
