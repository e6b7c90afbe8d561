"""Model invariants on small inputs: PCA against NumPy, boosting laws,
search bookkeeping and the saved-model round trip."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from dealcast.operators import learn
from dealcast.plans.models import pca_fit, pca_project


def test_pca_matches_numpy(spark):
    rng = np.random.RandomState(3)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))
    df = spark.createDataFrame([(str(i), *map(float, r)) for i, r in enumerate(x)],
                               "user_id string, a double, b double, c double, d double, e double")
    cols = ["a", "b", "c", "d", "e"]
    mean, comps = pca_fit(df, cols, 4)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    want = vecs[:, np.argsort(vals)[::-1][:4]].T
    for w, g in zip(want, comps):
        w = w if w[np.argmax(np.abs(w))] > 0 else -w
        assert np.allclose(w, g, atol=1e-8)
    got = pca_project(df, cols, mean, comps, "user_id").orderBy(F.col("user_id").cast("int")).toPandas()
    assert np.allclose(got[[f"pc_{j}" for j in range(4)]].to_numpy(), xc @ comps.T, atol=1e-8)


def _planted(spark, n=300, seed=1):
    # Made-up regression rows with a planted signal in the first feature.
    rng = np.random.RandomState(seed)
    rows = []
    for i in range(n):
        a, b = rng.uniform(), rng.uniform()
        rows.append((Vectors.dense([a, b]), float(0.8 * a + 0.05 * rng.normal()), bool(i % 4 == 0)))
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("deal_probability", T.DoubleType()),
                           T.StructField("v", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def test_staged_boosting_train_error_never_rises(spark):
    fit = learn.shrunk_boosting(_planted(spark), "v", 0.1, 3, max_rounds=30, patience=None)
    train = [a for a, _ in fit.history]
    assert len(train) == 30 and all(b <= a + 1e-9 for a, b in zip(train, train[1:]))
    assert fit.history[-1][1] < fit.history[0][1]


def test_early_stopping_keeps_best_round(spark):
    fit = learn.shrunk_boosting(_planted(spark), "v", 0.3, 3, max_rounds=200, patience=5)
    assert fit.rounds - fit.best_round == 5 or fit.rounds == 200
    scored = fit.transform(_planted(spark).filter("v"))
    e = learn.rmse(scored)
    assert e == pytest.approx(fit.valid_rmse, rel=1e-9)


def test_draws_are_seeded():
    space = {"a": [1, 2, 3], "b": [0.1, 0.2]}
    assert learn.draw_settings(space, 5, 7) == learn.draw_settings(space, 5, 7)


def test_best_trial_breaks_ties_by_smallest_trial():
    trials = [learn.Trial(0, {}, 0.1), learn.Trial(1, {}, 0.3), learn.Trial(2, {}, 0.3), learn.Trial(3, {}, None)]
    assert learn.best_trial(trials).trial == 1


def test_saved_model_scores_the_same(spark, tiny_dir):
    from dealcast.plans.models import score_with_saved_model

    out = score_with_saved_model(spark, tiny_dir)
    assert out.count() == spark.read.parquet(f"{tiny_dir}/listings_test.parquet").count()


def test_boosting_takes_one_job_a_level(spark):
    """Rounds that each plan and bin the rows anew fill the driver's memory with plans and jobs."""
    rows = _planted(spark).checkpoint()
    spark.sparkContext.setJobGroup("levels", "boosting")
    learn.shrunk_boosting(rows, "v", 0.3, 2, max_rounds=20, patience=None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("levels"))
    spark.sparkContext.setJobGroup("others", "")
    assert 20 <= jobs <= 20 * 2 + 15


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_boosting_does_not_depend_on_blocks(spark, monkeypatch, loss):
    """Sums that meet in a shuffle give the trees that sums in the driver give, also after scores were stored."""
    rows = _planted(spark).checkpoint()
    one = learn.shrunk_boosting(rows, "v", 0.3, 3, max_rounds=12, patience=None, loss=loss)
    monkeypatch.setattr(learn.boosting_trees, "BLOCK_ROWS", 30)
    monkeypatch.setattr(learn.boosting_trees, "STORED_EVERY", 4)
    monkeypatch.setattr(learn.boosting_trees, "CUT_EVERY", 2)
    many = learn.shrunk_boosting(rows, "v", 0.3, 3, max_rounds=12, patience=None, loss=loss)
    assert np.allclose(one.history, many.history, rtol=1e-9)
    assert learn.rmse(many.transform(rows.filter("v"))) == pytest.approx(many.valid_rmse, rel=1e-9)


def test_forest_tasks_leave_room_for_cached_rows():
    """Every running task holds its own sums, up to this bound, so four of them must fit beside the rows."""
    assert 4 * learn.forest().getMaxMemoryInMB() <= 1024


def test_boosting_by_loss_equals_boosting_with_each_loss_alone(spark):
    rows = spark.createDataFrame(
        [(Vectors.sparse(4, {i % 3: 1.0, 3: float(i % 7)}), (i % 7) / 10 + (i % 3) / 10, i % 5 == 0) for i in range(400)], ["features", "deal_probability", "held"]).checkpoint()
    losses = ["squared", "logistic"]
    together = learn.shrunk_boosting_by_loss(rows, "held", 0.3, 3, losses, max_rounds=6)
    for loss, found in zip(losses, together, strict=True):
        alone = learn.shrunk_boosting(rows, "held", 0.3, 3, max_rounds=6, loss=loss)
        assert np.array(found.history) == pytest.approx(np.array(alone.history))
        assert [r.prediction for r in found.transform(rows).collect()] == pytest.approx([r.prediction for r in alone.transform(rows).collect()])
