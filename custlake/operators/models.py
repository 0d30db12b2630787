"""Customer models on Spark MLlib: segments, churn, purchase propensity, spend forecast.

Features are per-customer aggregates of order and click history computed
with ordinary grouped aggregations (partial on the map side), using only
rows dated before each cut-off. Supervised models are trained out of time:
labels come from a window that ends at the scoring cut-off, features from
before that window, and the fitted model then scores features as of the
cut-off itself, so no label ever leaks into a score.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.times import MICROS_PER_DAY, day_number, epoch_micros
from custlake.operators.analytics import RFM_REFERENCE_DATE, click_sessions
from custlake.operators.current import first_deliveries
from custlake.operators.marketing import attributable_orders
from custlake.operators.ordered import running_aggregate
from custlake.operators.profiles import transform_orders
from custlake.sources import inputs
from custlake.sources.storage import checkpoint_root

SEED = 42
SEGMENTS = 4
CHURN_CUTOFF = date(2025, 4, 1)
HORIZON_DAYS = 90
PROPENSITY_DAYS = 7
FORECAST_CUTOFF = date(2025, 7, 1)

HISTORY_FEATURES = ("recency_days", "frequency", "monetary", "tenure_days", "orders_90d",
                    "spend_90d", "clicks_30d", "clicks_90d", "days_since_click")


def _ordering_orders(current_orders: DataFrame) -> DataFrame:
    return current_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & (F.col("status") != "cancelled"))


def history_features(current_orders: DataFrame, clicks: DataFrame, cutoff: date) -> DataFrame:
    """Per customer with an order before ``cutoff``: order and click history features."""
    cut = F.lit(cutoff)
    orders = _ordering_orders(current_orders).where(F.col("order_date") < cut)
    recent = F.col("order_date") >= F.date_sub(cut, HORIZON_DAYS)
    per_order = orders.groupBy("customer_id").agg(
        F.datediff(cut, F.max("order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary"),
        F.datediff(cut, F.min("order_date")).alias("tenure_days"),
        F.count_if(recent).alias("orders_90d"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0)).cast("double")
        .alias("spend_90d"),
    )
    click_day = F.to_date("clicked_at")
    before_cut = F.col("clicked_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    per_click = clicks.where(F.col("customer_id").isNotNull() & before_cut) \
        .groupBy("customer_id").agg(
            F.count_if(click_day >= F.date_sub(cut, 30)).alias("clicks_30d"),
            F.count_if(click_day >= F.date_sub(cut, HORIZON_DAYS)).alias("clicks_90d"),
            F.datediff(cut, F.max(click_day)).alias("days_since_click"),
        )
    joined = per_order.join(per_click, "customer_id", "left")
    return joined.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in HISTORY_FEATURES[:8]],
        F.coalesce(F.col("days_since_click"), F.lit(10_000)).cast("double")
        .alias("days_since_click"),
    )


def fit_persisted(pipeline: Pipeline, frame: DataFrame):
    """Fit an iterative pipeline on ``frame`` kept in executor memory (spilling to disk).

    Iterative learners pass over their input many times; keeping it avoids
    recomputing the feature plan each pass. Lost blocks are recomputed from
    the plan, and the copy is released once the model is fitted.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(frame)
    finally:
        frame.unpersist()


def _scaled_vector(columns, out: str = "features"):
    return [
        VectorAssembler(inputCols=list(columns), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True),
    ]


def customer_segments_kmeans(current_orders: DataFrame, k: int = SEGMENTS,
                             seed: int = SEED) -> DataFrame:
    """k segments learned from log-scaled recency, frequency and monetary value."""
    kept = current_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & ~F.col("status").isin("cancelled", "refunded"))
    rfm = kept.groupBy("customer_id").agg(
        F.datediff(F.lit(RFM_REFERENCE_DATE).cast("date"), F.max("order_date"))
        .alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("monetary"))
    feats = rfm.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    pipeline = Pipeline(stages=[*_scaled_vector(["_r", "_f", "_m"]),
                                KMeans(k=k, seed=seed, featuresCol="features",
                                       predictionCol="segment")])
    model = fit_persisted(pipeline, feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("segment").cast("int").alias("segment"))


def churn_labels(current_orders: DataFrame, cutoff: date, end: date | None = None) -> DataFrame:
    """Per customer: 1 when no order falls on the days from ``cutoff`` to ``end`` (90 days later)."""
    end = end or cutoff + timedelta(days=HORIZON_DAYS)
    orders = _ordering_orders(current_orders)
    in_window = (F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") <= F.lit(end))
    return orders.groupBy("customer_id").agg(
        F.when(F.count_if(in_window) > 0, F.lit(0)).otherwise(F.lit(1)).alias("churned"))


def churn_prediction(current_orders: DataFrame, clicks: DataFrame,
                     cutoff: date = CHURN_CUTOFF) -> DataFrame:
    """Churn probability at ``cutoff`` for customers who ordered before it.

    A logistic regression is fitted one horizon earlier (features before
    ``cutoff - 90 days``, labels from there to the day before ``cutoff``) and
    scores the features as of ``cutoff``.
    """
    train_cut = cutoff - timedelta(days=HORIZON_DAYS)
    first_clicks = first_deliveries(clicks, "customer_id", "clicked_at")
    train = history_features(current_orders, first_clicks, train_cut).join(
        churn_labels(current_orders, train_cut, cutoff - timedelta(days=1)), "customer_id")
    pipeline = Pipeline(stages=[
        *_scaled_vector(HISTORY_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01),
    ])
    model = fit_persisted(pipeline, train)
    score = history_features(current_orders, first_clicks, cutoff)
    scored = model.transform(score).join(churn_labels(current_orders, cutoff), "customer_id")
    return scored.select(
        "customer_id", F.col("churned").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"))


def session_order_labels(sessions: DataFrame, orders: DataFrame,
                         days: int = PROPENSITY_DAYS) -> DataFrame:
    """Each session with ``next_order_at``: the customer's first order at or after its end.

    Sessions and orders form one stream per customer scanned backwards in
    time; a running minimum of order times (a maximum of negated times)
    gives every session its next order without pairing rows.
    """
    sess = sessions.select("customer_id", "session_start", "session_end", "clicks", "campaigns",
                           F.col("session_end").alias("_t"), F.lit(1).alias("_kind"),
                           F.lit(None).cast("bigint").alias("_neg_order"))
    ords = orders.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("session_start"),
                         F.lit(None).cast("timestamp_ntz").alias("session_end"),
                         F.lit(None).cast("bigint").alias("clicks"),
                         F.lit(None).cast("bigint").alias("campaigns"),
                         F.col("placed_at").alias("_t"), F.lit(0).alias("_kind"),
                         (-epoch_micros("placed_at")).alias("_neg_order"))
    events = sess.unionByName(ords).withColumns({
        "_desc": -epoch_micros("_t"), "_chunk": -day_number("_t")})
    scanned = running_aggregate(events, "customer_id", ["_desc", "_kind"], "_chunk",
                                "_neg_order", "_next", how="max")
    next_micros = -F.col("_next")
    return scanned.where(F.col("_kind") == 1).select(
        "customer_id", "session_start", "session_end", "clicks", "campaigns",
        F.when(F.col("_next").isNotNull(),
               (next_micros - epoch_micros("session_end")) <= days * MICROS_PER_DAY)
        .cast("int").alias("ordered_within_7d"))


def prior_order_history(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each session with the customer's orders placed before it starts.

    Adds ``prior_orders`` and ``days_since_order`` (NULL before the first
    order) from a forward scan of sessions and orders per customer.
    """
    keys = ["customer_id", "session_start", "session_end"]
    sess = sessions.select(*keys, F.col("session_start").alias("_t"), F.lit(1).alias("_kind"),
                           F.lit(0).alias("_is_order"),
                           F.lit(None).cast("bigint").alias("_order_at"))
    ords = orders.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("session_start"),
                         F.lit(None).cast("timestamp_ntz").alias("session_end"),
                         F.col("placed_at").alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(1).alias("_is_order"), epoch_micros("placed_at").alias("_order_at"))
    events = sess.unionByName(ords).withColumn("_chunk", day_number("_t"))
    counted = running_aggregate(events, "customer_id", ["_t", "_kind"], "_chunk",
                                "_is_order", "_prior", how="sum")
    scanned = running_aggregate(counted, "customer_id", ["_t", "_kind"], "_chunk",
                                "_order_at", "_last_order", how="max")
    return scanned.where(F.col("_kind") == 1).select(
        *keys, F.coalesce("_prior", F.lit(0)).alias("prior_orders"),
        ((epoch_micros("session_start") - F.col("_last_order")) / F.lit(MICROS_PER_DAY))
        .alias("days_since_order"))


def purchase_propensity(clicks: DataFrame, orders: DataFrame,
                        holdout_days: int = 90) -> DataFrame:
    """Probability that a click session leads to an order within seven days.

    Sessions whose seven-day outcome was known before the last
    ``holdout_days`` train a logistic regression; every session is scored.
    Output: customer, session bounds, clicks, observed outcome and score.
    """
    sessions = click_sessions(clicks)
    placed = attributable_orders(orders)
    labelled = session_order_labels(sessions, placed).fillna({"ordered_within_7d": 0})
    history = prior_order_history(sessions, placed)
    # Written once: the last session, the training and the scores all read it.
    checkpoint_root(clicks.sparkSession)
    labelled = labelled.join(history, ["customer_id", "session_start", "session_end"], "left").checkpoint()
    feats = labelled.withColumns({
        "_prior": F.log1p(F.col("prior_orders").cast("double")),
        "_since": F.log1p(F.coalesce(F.col("days_since_order"), F.lit(3650.0))),
        "_clicks": F.log1p(F.col("clicks").cast("double")),
        "_campaigns": F.col("campaigns").cast("double"),
        "_minutes": F.log1p(epoch_micros("session_end").cast("double") / 6e7
                            - epoch_micros("session_start").cast("double") / 6e7),
        "_hour": F.hour("session_start").cast("double"),
        "_weekday": F.dayofweek("session_start").cast("double"),
    })
    last = feats.agg(F.max("session_end")).first()[0]
    # The latest session end goes back as text so no time zone shifts it.
    split = F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz") \
        - F.expr(f"INTERVAL {holdout_days} DAYS")
    train = feats.where(F.col("session_end") < split - F.expr(f"INTERVAL {PROPENSITY_DAYS} DAYS"))
    pipeline = Pipeline(stages=[
        *_scaled_vector(["_clicks", "_campaigns", "_minutes", "_hour", "_weekday",
                         "_prior", "_since"]),
        LogisticRegression(featuresCol="features", labelCol="ordered_within_7d", maxIter=50,
                           regParam=0.01),
    ])
    model = fit_persisted(pipeline, train)
    return model.transform(feats).select(
        "customer_id", "session_start", "session_end", "clicks", "ordered_within_7d",
        (F.col("session_end") < split).alias("in_training_period"),
        vector_to_array("probability")[1].alias("propensity"))


def spend_labels(current_orders: DataFrame, start: date, days: int = HORIZON_DAYS) -> DataFrame:
    end = start + timedelta(days=days)
    orders = _ordering_orders(current_orders).where(~F.col("status").isin("refunded"))
    window = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    return orders.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(window, F.col("amount"))), F.lit(0)).cast("double")
        .alias("spend_next_90d"))


def customer_spend_forecast(current_orders: DataFrame, clicks: DataFrame,
                            cutoff: date = FORECAST_CUTOFF) -> DataFrame:
    """Forecast each customer's spend in the 90 days after ``cutoff``.

    Gradient-boosted trees learn the next-90-day spend from history
    features one horizon earlier, then forecast from history up to
    ``cutoff``; forecasts are never negative.
    """
    train_cut = cutoff - timedelta(days=HORIZON_DAYS)
    first_clicks = first_deliveries(clicks, "customer_id", "clicked_at")
    train = history_features(current_orders, first_clicks, train_cut).join(
        spend_labels(current_orders, train_cut), "customer_id")
    model = fit_persisted(Pipeline(stages=[
        VectorAssembler(inputCols=list(HISTORY_FEATURES), outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="spend_next_90d", maxIter=30, maxDepth=4,
                     seed=SEED),
    ]), train)
    now = history_features(current_orders, first_clicks, cutoff)
    return model.transform(now).select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_spend_90d"))


# Runners over a folder of raw extracts -------------------------------------------------


def customer_segments_kmeans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segments_kmeans(transform_orders(inputs.orders(spark, tables_dir)))


def churn_prediction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_prediction(transform_orders(inputs.orders(spark, tables_dir)),
                            inputs.clicks(spark, tables_dir))


def purchase_propensity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_propensity(inputs.clicks(spark, tables_dir), inputs.orders(spark, tables_dir))


def customer_spend_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend_forecast(transform_orders(inputs.orders(spark, tables_dir)),
                                   inputs.clicks(spark, tables_dir))
