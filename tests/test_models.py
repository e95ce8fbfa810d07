"""Model jobs: held-out churn ranking quality, clusters and forecasts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from retentio.plans import jobs


def test_churn_propensity_ranks_held_out_churners(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.churn_propensity_model(spark, folder)
    facts = jobs.warehouse(spark, folder).facts
    cutoff = dt.date(2024, 6, 30)
    later = facts.filter((F.col("order_date") > F.lit(cutoff))
                         & (F.col("order_date") <= F.lit(cutoff + dt.timedelta(days=90))))
    back = later.select("customer_id").distinct().withColumn("back", F.lit(1))
    labelled = scored.join(back, "customer_id", "left").select(
        "churn_probability", F.when(F.col("back").isNull(), 1.0).otherwise(0.0).alias("label"))
    known = facts.filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(cutoff)))
    assert scored.count() == known.select("customer_id").distinct().count()
    assert scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability",
                                        labelCol="label").evaluate(labelled)
    assert auc >= 0.75


def test_value_clusters_cover_every_customer(spark, sample_dir):
    clusters = jobs.customer_value_clusters(spark, sample_dir)
    summary = jobs.warehouse(spark, sample_dir).summary
    assert clusters.count() == summary.select("customer_id").distinct().count()
    assert clusters.select("cluster").distinct().count() == 4


def test_next_order_after_last_order(spark, sample_dir):
    forecast = jobs.next_order_forecast(spark, sample_dir)
    active = jobs.warehouse(spark, sample_dir).dimension.filter("customer_status = 'Active'")
    assert forecast.count() == active.select("customer_id").distinct().count()
    last_day = jobs.dataset_anchor(spark, sample_dir).first()[0]
    assert forecast.filter(F.col("predicted_next_order_date") <= F.lit(last_day)).count() == 0


def test_lifetime_model_predicts_held_out_purchases(spark, data_root):
    from retentio.operators import lifetime

    folder = os.path.join(data_root, "sf0.01")
    facts = jobs.warehouse(spark, folder).facts
    cutoff = dt.date(2023, 12, 31)
    history = lifetime.purchase_history(facts.filter(F.col("order_date") <= F.lit(cutoff)))
    params = lifetime.fit(history.checkpoint())
    predicted = lifetime.score(history, params, 52.0)
    actual = (facts.filter((F.col("order_date") > F.lit(cutoff)) & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count_distinct("order_date").alias("actual")))
    both = predicted.join(actual, "customer_id", "left").fillna({"actual": 0})
    row = both.agg(F.sum("expected_purchases").alias("p"), F.sum("actual").alias("a"),
                   F.corr("expected_purchases", "actual").alias("c")).first()
    assert row.c >= 0.8
    assert abs(row.p - row.a) <= 0.25 * row.a
    assert both.filter((F.col("probability_alive") < 0) | (F.col("probability_alive") > 1)).count() == 0


def test_value_clusters_are_well_separated(spark, sample_dir):
    from pyspark.ml.evaluation import ClusteringEvaluator

    from retentio.operators import models

    facts = jobs.warehouse(spark, sample_dir).facts
    _, model = models.value_clusters(facts)
    scored = model.transform(models.rfm_features(facts))
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(scored)
    assert silhouette >= 0.4


def test_next_order_forecast_beats_one_typical_gap(spark, data_root):
    from retentio.operators import customers, models

    w = jobs.warehouse(spark, os.path.join(data_root, "sf0.01"))
    cutoff = dt.date(2023, 12, 31)
    past = w.facts.filter(F.col("order_date") <= F.lit(cutoff))
    dimension = customers.customer_dimension(customers.customer_profile(w.customers, past))
    forecast = models.next_order_forecast(past, dimension)
    actual = (w.facts.filter((F.col("order_date") > F.lit(cutoff)) & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("order_date").alias("actual")))
    both = forecast.join(actual, "customer_id")
    typical = forecast.filter("basis = 'typical gap'").select("expected_gap_days").first()
    typical = typical[0] if typical else both.agg(
        F.percentile_approx("expected_gap_days", 0.5)).first()[0]
    row = both.agg(
        F.avg(F.abs(F.datediff("predicted_next_order_date", "actual"))).alias("model"),
        F.avg(F.abs(F.datediff(F.date_add("last_order_date", F.lit(typical)), "actual")))
        .alias("typical")).first()
    assert row.model < row.typical
