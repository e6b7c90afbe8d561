"""Out-of-fold scores, jobs that continue after a stop, and the whole forecast on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from dealcast.operators import learn
from dealcast.plans import models
from dealcast.sources import store


class Seen:
    """A stand-in for a model: scores 1 for rows that it was fitted on."""

    def __init__(self, rows):
        self.ids = [r.item_id for r in rows.select("item_id").collect()]

    def transform(self, rows):
        return rows.withColumn("prediction", F.col("item_id").isin(self.ids).cast("double"))


def test_logistic_boosting_by_hand(spark):
    """One split of one feature: shares 0.25 of 8 rows and 0.75 of 4 around a mean of 5/12."""
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(Vectors.dense(0.0), 0.25)] * 8 + [(Vectors.dense(1.0), 0.75)] * 4, ["features", "deal_probability"])
    fit = learn.shrunk_boosting(rows, None, 1.0, 1, max_rounds=1, loss="logistic")
    got = {r.features[0]: r.prediction for r in fit.transform(rows).collect()}
    import math

    mean, start = 5 / 12, math.log((5 / 12) / (7 / 12))
    for x, y in ((0.0, 0.25), (1.0, 0.75)):
        leaf = (y - mean) / (mean * (1 - mean))
        assert got[x] == pytest.approx(1 / (1 + math.exp(-start - leaf)))


def test_periods_model_scores_every_test_listing(spark, sf_dir):
    out = models.periods_model(spark, sf_dir)
    assert out.count() == spark.read.parquet(f"{sf_dir}/listings_test.parquet").count()
    assert out.filter("deal_probability is null").count() == 0
    report = {r.metric: r.value for r in spark.read.parquet(store.output_path(spark, "reports", "periods_model")).collect()}
    assert report["holdout_rmse"] <= 1.02 * report["mean_baseline_rmse"]


def test_every_class_scorer_can_steer_a_search(spark):
    from pyspark.ml.linalg import Vectors

    rows = spark.createDataFrame([(float(y), float(p > 0.5), Vectors.dense(1 - p, p)) for y, p in ((1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1))],
                                 ["deal_class", "prediction", "probability"])
    got = {name: models._score(rows, name, "deal_class") for name in models.CLASS_SCORERS}
    assert got["accuracy"] == got["f1"] == got["precision_macro"] == 0.5 and got["roc_auc"] == 0.75
    assert got["adjusted_rand_score"] == pytest.approx(-0.5)
