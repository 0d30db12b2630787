"""Customer models judged by held-out accuracy on the sf0.01 tables."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from custlake.operators import models


def _auc(df, score, label):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="_y").evaluate(
        df.withColumn("_y", F.col(label).cast("double")))


def test_churn_probability_ranks_churners(spark, sf001):
    scored = models.churn_prediction_from_tables(spark, sf001)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)) \
        .count() == 0
    assert _auc(scored, "churn_probability", "churned") >= 0.6


def test_purchase_propensity_on_held_out_sessions(spark, sf001):
    scored = models.purchase_propensity_from_tables(spark, sf001)
    # Scores read the written features and do not compute them again.
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
    held_out = scored.where(~F.col("in_training_period"))
    assert held_out.count() > 0
    assert _auc(held_out, "propensity", "ordered_within_7d") >= 0.6


def test_segments_cover_every_ordering_customer(spark, sf001):
    segments = models.customer_segments_kmeans_from_tables(spark, sf001)
    assert segments.select("segment").distinct().count() == models.SEGMENTS
    assert segments.count() == segments.select("customer_id").distinct().count()


def test_spend_forecast_beats_a_constant_on_a_back_test(spark, sf001):
    import datetime as dt

    from custlake.operators.profiles import transform_orders
    from custlake.sources import inputs

    orders = transform_orders(inputs.orders(spark, sf001))
    clicks = inputs.clicks(spark, sf001)
    cutoff = dt.date(2025, 4, 1)
    forecast = models.customer_spend_forecast(orders, clicks, cutoff)
    actual = models.spend_labels(orders, cutoff)
    joined = forecast.join(actual, "customer_id", "left").fillna({"spend_next_90d": 0.0})
    mean = joined.agg(F.avg("spend_next_90d")).first()[0]
    errors = joined.agg(
        F.avg((F.col("forecast_spend_90d") - F.col("spend_next_90d")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("spend_next_90d")) ** 2).alias("constant")).first()
    assert forecast.where(F.col("forecast_spend_90d") < 0).count() == 0
    assert errors.model < errors.constant


def test_an_order_on_the_last_day_of_the_window_is_no_churn(spark):
    orders = spark.createDataFrame(
        [(1, 1, "2025-06-30"), (2, 2, "2025-07-01"), (3, 3, "2025-04-01")],
        "order_id long, customer_id long, d string").selectExpr(
        "order_id", "customer_id", "date(d) AS order_date", "'paid' AS status", "decimal(1) AS amount")
    labels = models.churn_labels(orders, models.CHURN_CUTOFF)
    assert {r.customer_id: r.churned for r in labels.collect()} == {1: 0, 2: 1, 3: 0}
