"""Learned fills and profiles: calorie imputation, activity-type prediction and
athlete segments, trained with Spark ML so fitting is distributed too."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.checks import normalized_type

#: Numeric fact columns used as features; a missing value becomes -1 plus a
#: missing-value flag, so trees can split on "not recorded".
CALORIE_FEATURES = ["moving_time_seconds", "elapsed_time_seconds", "distance_km",
                    "elevation_gain_m", "average_heart_rate"]
TYPE_FEATURES = ["distance_km", "moving_time_seconds", "elapsed_time_seconds", "average_speed_mps",
                 "max_speed_mps", "elevation_gain_m", "average_heart_rate", "max_heart_rate"]


def _numeric(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    out, names = df, []
    for c in cols:
        out = out.withColumns({f"f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)),
                               f"m_{c}": F.col(c).isNull().cast("double")})
        names += [f"f_{c}", f"m_{c}"]
    return out, names


def _hour(df: DataFrame) -> DataFrame:
    return df.withColumn("f_hour", F.coalesce(F.hour("activity_datetime").cast("double"), F.lit(-1.0)))


def calorie_features(fact: DataFrame) -> tuple[DataFrame, list[str]]:
    df, names = _numeric(fact.withColumn("type_label", F.coalesce(normalized_type(F.col("activity_type")),
                                                                  F.lit("unknown"))),
                         CALORIE_FEATURES)
    return df, names


def fit_calorie_model(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    df, names = calorie_features(labelled)
    n_types = df.select(F.count_distinct("type_label")).first()[0]  # a tree needs a bin for each type
    stages = [StringIndexer(inputCol="type_label", outputCol="type_idx", handleInvalid="keep"),
              VectorAssembler(inputCols=[*names, "type_idx"], outputCol="features"),
              GBTRegressor(featuresCol="features", labelCol="calories", maxIter=40, maxDepth=5,
                           maxBins=max(64, n_types + 1), seed=seed)]
    return Pipeline(stages=stages).fit(df)


def predict_calories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    df, _ = calorie_features(rows)
    return model.transform(df).withColumn(
        "predicted_calories", F.greatest(F.col("prediction"), F.lit(0.0)))


def calorie_imputation(fact: DataFrame) -> DataFrame:
    """Predicted calories for every activity that has none, learned from those that do."""
    labelled = fact.where(F.col("calories").isNotNull())
    model = fit_calorie_model(labelled)
    return predict_calories(model, fact.where(F.col("calories").isNull())).select(
        "activity_id", "athlete_id", "predicted_calories")


def type_features(fact: DataFrame) -> tuple[DataFrame, list[str]]:
    df, names = _numeric(_hour(fact), TYPE_FEATURES)
    return df, [*names, "f_hour"]


def fit_type_model(labelled: DataFrame, seed: int = 7) -> tuple[list[str], PipelineModel]:
    """Fit the type classifier; returns (label names by index, fitted pipeline)."""
    df, names = type_features(labelled.withColumn("label_text", normalized_type(F.col("activity_type"))))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip").fit(df)
    stages = [VectorAssembler(inputCols=names, outputCol="features"),
              RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60,
                                     maxDepth=12, maxBins=64, seed=seed)]
    return list(indexer.labelsArray[0]), Pipeline(stages=stages).fit(indexer.transform(df))


def predict_types(model: tuple[list[str], PipelineModel], rows: DataFrame) -> DataFrame:
    labels, pipeline = model
    df, _ = type_features(rows)
    out = pipeline.transform(df)
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return out.withColumn("predicted_type", label_of)


def activity_type_classifier(fact: DataFrame) -> DataFrame:
    """Predicted normalized type for each activity whose type is missing."""
    model = fit_type_model(fact.where(F.col("activity_type").isNotNull()))
    return predict_types(model, fact.where(F.col("activity_type").isNull())).select(
        "activity_id", "athlete_id", "predicted_type")


#: Sport families of the athlete profile.
SEGMENT_SPORTS = ["run", "ride", "swim", "walk", "hike", "weighttraining"]


def athlete_profiles(fact: DataFrame) -> DataFrame:
    """Per athlete: share of activities per sport family, weekly hours and median run pace."""
    label = normalized_type(F.col("activity_type"))
    weeks = F.greatest(F.lit(1.0), (F.datediff(F.max("activity_date"), F.min("activity_date")) + 1) / 7.0)
    share: list[Column] = [
        (F.count_if(label.contains(s)) / F.count(F.lit(1))).alias(f"share_{s}") for s in SEGMENT_SPORTS]
    return fact.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("activities"), *share,
        (F.sum(F.col("moving_time_seconds").cast("double")) / 3600.0 / weeks).alias("weekly_hours"),
        F.percentile_approx(F.when(F.col("is_run"), F.col("pace_min_per_km")), 0.5, 1000)
        .alias("median_run_pace"))


def athlete_segments(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster athletes into ``k`` training profiles (k-means on scaled profiles)."""
    prof = athlete_profiles(fact)
    cols = [f"share_{s}" for s in SEGMENT_SPORTS] + ["weekly_hours", "pace_f"]
    prof = prof.withColumn("pace_f", F.coalesce(F.col("median_run_pace"), F.lit(0.0)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)])
    model = pipe.fit(prof)
    return model.transform(prof).select(
        "athlete_id", F.col("segment").cast("int"), "activities",
        *[f"share_{s}" for s in SEGMENT_SPORTS], "weekly_hours", "median_run_pace")
