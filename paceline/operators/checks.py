"""Data-quality checks: declared uniqueness and not-null tests, duplicate ids,
missing required fields, column profiles, plausibility rules, type spellings.

Each check returns the violations (or a count of them) as a DataFrame; an
empty result, or a count of 0, passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.schemas import RAW_COLUMNS


def check_unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values occurring more than once (within each ``by`` group), with counts."""
    keys = [*by, column]
    return (df.where(F.col(column).isNotNull()).groupBy(*keys).count()
            .where(F.col("count") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def declared_checks(model: str, df: DataFrame, unique: Sequence[str], not_null: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Failures of each check of one model.

    A value fails ``unique`` once, however often it is repeated within its ``by`` group; NULLs are no values.
    Each row that is NULL in a column fails its ``not_null``.
    Rows that are already dealt out by the ``by`` columns are counted where they are.
    """
    parts = []
    for i, c in enumerate(unique):
        nulls = not_null if i == 0 else []  # every grouping holds all rows, so the first one counts the NULLs
        groups = df.groupBy(*by, c).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(x).isNull()).alias(f"nulls_{x}") for x in nulls])
        tests = [(c, "unique", F.count_if(F.col(c).isNotNull() & (F.col("n") > 1)))]
        tests += [(x, "not_null", F.coalesce(F.sum(f"nulls_{x}"), F.lit(0))) for x in nulls]
        rows = [F.struct(F.lit(model).alias("model"), F.lit(x).alias("column_name"), F.lit(test).alias("test"), n.cast("long").alias("failures"))
                for x, test, n in tests]
        parts.append(groups.agg(F.array(*rows).alias("rows")).select(F.inline("rows")))
    return reduce(DataFrame.unionByName, parts)


#: The declared checks: model -> (unique columns, not-null columns, per-athlete?).
DECLARED_CHECKS = {
    "stage_activities": (["activity_id"],
                         ["activity_id", "activity_datetime", "activity_date", "activity_type"], False),
    "date_dimension": (["date_key", "date_day"], ["date_key", "date_day"], True),
    "activity_fact": (["activity_id"], ["activity_id", "activity_date_key", "activity_date"], False),
    "run_progression": (["week_start_date_key"],
                        ["week_start_date_key", "week_start_date", "week_end_date", "run_count"], True),
    "weekly_training": (["week_start_date_key"],
                        ["week_start_date_key", "week_start_date", "week_end_date"], True),
}


def data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the 22 declared checks; one row per check with its failure count.

    Unique failures count distinct non-NULL values occurring more than once;
    calendar and week columns are unique within each athlete.
    """
    return reduce(DataFrame.unionByName, [
        declared_checks(model, models[model], unique, not_null, ["athlete_id"] if per_athlete else [])
        for model, (unique, not_null, per_athlete) in DECLARED_CHECKS.items()])


def duplicate_activity_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, with how many rows, row versions and athletes.

    Only rows of repeated ids reach the whole-row grouping, so the wide
    comparison runs on a small share of the table.
    """
    repeated = (raw.where(F.col("activity_id").isNotNull()).groupBy("activity_id").count()
                .where(F.col("count") > 1).select("activity_id"))
    rows = raw.join(repeated, "activity_id", "left_semi")
    versions = rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("activity_id")
            .agg(F.sum("n").cast("long").alias("occurrences"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("athlete_id").alias("athlete_ids")))


#: Staged columns that must never be NULL.
REQUIRED_COLUMNS = ["activity_id", "activity_datetime", "activity_date", "activity_type"]


def null_required_fields(stg: DataFrame) -> DataFrame:
    """One row per staged row and required column that is NULL in it."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c))
                                       for c in REQUIRED_COLUMNS]))
    return (stg.select("activity_id", "athlete_id", broken.alias("cols"))
            .where(F.size("cols") > 0)
            .select("activity_id", "athlete_id", F.explode("cols").alias("column_name")))


def column_null_profile(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Null, non-null and distinct counts of every column.

    Each value becomes a narrow row of its own, typed as its column is, so that the values of all
    columns are counted in one grouping over all tasks.
    """
    types = list(dict.fromkeys(raw.schema[c].dataType for c in columns))
    kinds = [f"v{k}" for k in range(len(types))]
    cells = [F.struct(F.lit(i).alias("place"), *[
        (F.col(c) if raw.schema[c].dataType == t else F.lit(None)).cast(t).alias(v) for v, t in zip(kinds, types)])
        for i, c in enumerate(columns)]
    values = raw.select(F.inline(F.array(*cells))).groupBy("place", *kinds).agg(F.count(F.lit(1)).alias("n"))
    filled = reduce(Column.__or__, [F.col(v).isNotNull() for v in kinds])
    counts = values.groupBy("place").agg(
        F.sum(F.when(~filled, F.col("n"))).alias("nulls"), F.sum(F.when(filled, F.col("n"))).alias("filled"),
        F.count_if(filled).alias("values"))
    names = raw.sparkSession.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return names.join(counts, "place", "left").select(
        "column_name", count("nulls").alias("null_count"), count("filled").alias("non_null_count"),
        count("values").alias("distinct_count"))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def plausibility_rules() -> list[tuple[str, Column]]:
    """Fixed plausibility rules over staged columns; each is checked only on non-NULL inputs."""
    def below0(c: str) -> Column:
        return _true(F.col(c) < 0)

    def hr_bad(c: str) -> Column:
        return _true((F.col(c) < 30) | (F.col(c) > 230))

    return [
        ("moving_exceeds_elapsed", _true(F.col("moving_time_seconds") > F.col("elapsed_time_seconds"))),
        ("negative_measure", below0("distance_m") | below0("elevation_gain_m")
         | below0("calories") | below0("relative_effort")),
        ("heart_rate_out_of_range", hr_bad("average_heart_rate") | hr_bad("max_heart_rate")),
        ("run_too_fast", _true(F.col("is_run") & (F.col("average_speed_kmh") > 25))),
        ("date_before_2000", _true(F.col("activity_date") < F.lit("2000-01-01").cast("date"))),
    ]


def implausible_values(stg: DataFrame) -> DataFrame:
    """One row per staged row and broken plausibility rule."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name))
                                       for name, cond in plausibility_rules()]))
    return (stg.select("activity_id", "athlete_id", broken.alias("rules"))
            .where(F.size("rules") > 0)
            .select("activity_id", "athlete_id", F.explode("rules").alias("rule")))


def normalized_type(c: Column) -> Column:
    """Type label in lower case without white space, hyphens or underscores."""
    return F.lower(F.regexp_replace(c, r"[\s\-_]+", ""))


def activity_type_spellings(raw: DataFrame) -> DataFrame:
    """Each raw type label with its normalized form and how many spellings share it."""
    per_type = (raw.where(F.col("activity_type").isNotNull())
                .groupBy("activity_type")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("athlete_id").alias("athletes")))
    norm = normalized_type(F.col("activity_type"))
    return per_type.select(
        "activity_type", norm.alias("normalized_type"), "rows", "athletes",
        F.count(F.lit(1)).over(Window.partitionBy(norm)).alias("variants"))
