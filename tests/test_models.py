"""Held-out quality of the learned fills, over the stored sf0.001 tables."""

from pyspark.sql import functions as F

from paceline.operators import models
from paceline.operators.checks import normalized_type
from paceline.plans import jobs


def test_held_out_quality(spark, data_dir):
    fact = jobs.fact(spark, data_dir).cache()
    held_out = F.col("activity_id") % 5 == 0

    typed = fact.where("activity_type is not null")
    found = models.predict_types(models.fit_type_model(typed.where(~held_out)), typed.where(held_out))
    assert found.agg(F.avg((F.col("predicted_type") == normalized_type(F.col("activity_type"))).cast("int"))).first()[0] >= 0.7

    known = fact.where("calories is not null")
    found = models.predict_calories(models.fit_calorie_model(known.where(~held_out)), known.where(held_out)).where("calories > 0")
    error = F.abs(F.col("predicted_calories") - F.col("calories")) / F.col("calories")
    assert found.agg(F.median(error)).first()[0] <= 0.25
