"""Results that must not depend on how rows are stored or partitioned, and the model searches."""

import pytest
from pyspark.sql import functions as F

from dealcast.operators import learn
from dealcast.plans import models, profiles

TABLES = ("listings_train", "listings_test", "active_train", "active_test", "periods_train", "periods_test")


@pytest.fixture(scope="module")
def folders(spark, tiny_dir, tmp_path_factory):
    """The tables as folders of part files, as Spark writes large ones."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_forest_does_not_depend_on_partitioning(spark):
    rows = spark.range(900).select(F.col("id").cast("string").alias("item_id"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    rows = rows.withColumn(learn.LABEL, F.col("a") * 0.7 + F.col("b") * 0.1).checkpoint()
    data = models.VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    scores = []
    for parts in (1, 7):
        model = learn.forest(5, 1.0, 5, True).fit(learn.spread(data.repartition(parts)))
        scores.append({r.item_id: r.prediction for r in model.transform(data).collect()})
    assert scores[0] == scores[1]


@pytest.mark.parametrize(("rows", "slope", "corr"), [
    ([(1.0, 0.2), (1.0, 0.4)], None, None),
    ([(1.0, 0.3), (2.0, 0.3), (3.0, 0.3)], 0.0, None),
    ([(1.0, 0.3)], None, None),
    ([(1.0, 0.1), (2.0, 0.2), (3.0, 0.3)], 0.1, 1.0),
])
def test_trend_of_constant_values(spark, monkeypatch, rows, slope, corr):
    frame = spark.createDataFrame(rows, "norm_price_log double, deal_probability double")
    monkeypatch.setattr(profiles, "_train_norm_prices", lambda *_: frame)
    r = profiles.price_label_trend(spark, "").first()
    assert r.n == len(rows)
    assert (r.slope, r.corr) == (slope if slope is None else pytest.approx(slope), corr if corr is None else pytest.approx(corr))


def test_distinct_users_are_exact_when_few(spark, tiny_dir):
    rows = None
    for name in TABLES[:4]:
        part = spark.read.parquet(f"{tiny_dir}/{name}.parquet").select("region", "user_id")
        rows = part if rows is None else rows.union(part)
    want = {r.region: r.n for r in rows.groupBy("region").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert {r.region: r.users for r in profiles.distinct_users_approx(spark, tiny_dir).collect()} == want


@pytest.mark.parametrize("mode", ["regression", "classification"])
def test_search_keeps_and_scores_the_best(spark, tiny_dir, mode):
    trials = models.auto_model_search(spark, tiny_dir, mode=mode, max_time_mins=0.15, parallelism=4).collect()
    scored = [t for t in trials if t.cv_score is not None]
    best = [t for t in trials if t.is_best]
    assert len(best) == 1 and best[0].cv_score == max(t.cv_score for t in scored)
    assert best[0].holdout_score is not None


def test_boosting_search_ranks_and_saves(spark, tiny_dir, monkeypatch):
    monkeypatch.setitem(models.BOOSTING_SPACE, "rounds", [3, 5])
    trials = models.random_search_boosting(spark, tiny_dir, n=2).collect()
    assert [t.trial for t in sorted(trials, key=lambda t: t.trial)] == [0, 1]
    best = next(t for t in trials if t.is_best)
    assert best.mean_cv_r2 == max(t.mean_cv_r2 for t in trials)
    saved = models.PipelineModel.load(models.store.output_path(spark, "models", "random_search_boosting"))
    assert len(saved.stages) > 1
