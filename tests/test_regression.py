"""Least squares and lasso from moments against NumPy on the rows themselves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.operators import metrics
from dealcast.operators import regression as reg
from dealcast.plans import profiles


def _moments(x: np.ndarray, y: np.ndarray):
    data = np.column_stack([y, x])
    return data.mean(axis=0), np.cov(data, rowvar=False, bias=True)


def _listing_rows(spark, folder):
    rows = spark.read.parquet(f"{folder}/listings_train.parquet").toPandas()
    rows = rows[(rows.price < 100000) & rows.item_seq_number.notna()]
    return rows


def _design(rows, codes):
    return np.column_stack([np.ones(len(rows)), rows.price, rows.item_seq_number.astype(float), rows.region.map(codes)])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_category_fits_equal_least_squares(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = _listing_rows(spark, folder)
    rows = rows[rows.category_name.notna()]
    codes = {r: i for i, r in enumerate(sorted(rows.region.unique()))}
    pooled = np.linalg.lstsq(_design(rows, codes), rows.deal_probability, rcond=None)[0]
    got = {r.category_name: r for r in profiles.category_price_regression_top(spark, folder).collect()}
    assert sorted(r.rank for r in got.values()) == list(range(1, len(got) + 1)) and set(rows.category_name) <= set(got)
    solved = 0
    for name, part in rows.groupby("category_name"):
        x, y, r = _design(part, codes), part.deal_probability.to_numpy(), got[name]
        sst = ((y - y.mean()) ** 2).sum()
        assert r.n == len(part)
        if sst > 0:
            assert r.r2_pooled == pytest.approx(1 - ((y - x @ pooled) ** 2).sum() / sst, rel=1e-6, abs=1e-8)
        if np.linalg.matrix_rank(x / np.linalg.norm(x, axis=0).clip(1e-300)) < 4:
            assert r.intercept is None and r.r2 is None
            continue
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.allclose([r.intercept, r.b_price, r.b_seq, r.b_region], fit, rtol=1e-5, atol=1e-12)
        solved += 1
    assert solved > 3


def test_lasso_meets_the_optimality_conditions():
    rng = np.random.default_rng(5)
    for _ in range(30):
        x = rng.normal(size=(50, 3)) @ rng.normal(size=(3, 3)) * [1000, 5, 1]
        means, cov = _moments(x, x @ [0.001, 0.1, 0.5] * rng.uniform(0, 2) + rng.normal(size=50))
        before = 1.0
        for alpha in (0, 0.01, 0.1, 1, 10):
            fit = reg.lasso(means, cov, alpha)
            b, pull = fit[1:], cov[0, 1:] - cov[1:, 1:] @ fit[1:]
            scale = np.sqrt(np.diag(cov)[1:])
            assert (np.abs(pull[b != 0] - alpha * np.sign(b[b != 0])) <= 1e-8 * scale[b != 0]).all()
            assert (np.abs(pull[b == 0]) <= alpha + 1e-8 * scale[b == 0]).all()
            r2 = reg.r_squared(fit, means, cov)
            assert r2 <= before + 1e-12
            before = r2


def test_fits_that_rows_do_not_determine():
    x = np.column_stack([np.arange(10.0), np.arange(10.0), np.full(10, 3.0)])
    means, cov = _moments(x, np.arange(10.0))
    assert reg.lasso(means, cov, 0) is None  # a repeated and a constant predictor
    assert reg.lasso(means, cov, 0.1) is None  # weight moves freely between the first two
    assert reg.lasso(means, cov, 1000).tolist() == [means[0], 0, 0, 0]
    x[:, 1] *= 2  # a predictor on the larger scale costs less, so it alone stays
    fit = reg.lasso(*_moments(x, np.arange(10.0)), 0.1)
    assert fit[1] == 0 and fit[2] > 0


def test_lasso_path_on_listings(spark, sf_dir):
    rows = _listing_rows(spark, sf_dir)
    codes = {r: i for i, r in enumerate(sorted(rows.region.unique()))}
    path = profiles.label_lasso_path(spark, sf_dir).orderBy("alpha").collect()
    plain = np.linalg.lstsq(_design(rows, codes), rows.deal_probability, rcond=None)[0]
    assert np.allclose(path[0][2:6], plain, rtol=1e-6)
    assert [r.n for r in path] == [len(rows)] * 5 and all(a.r2 >= b.r2 - 1e-12 for a, b in zip(path, path[1:]))


def test_rand_index_and_class_means(spark):
    """Worked by hand: 2 hits, 1 false alarm, 1 miss and 4 rejections; the other model predicts one class only."""
    pairs = [("m", 0.9, 0.9)] * 2 + [("m", 0.9, 0.1), ("m", 0.1, 0.9)] + [("m", 0.1, 0.1)] * 4 + [("one", 0.1, 0.1)] * 3
    got = {r.model: r for r in metrics.class_scores(spark.createDataFrame(pairs, "model string, score double, y double")).collect()}
    m = got["m"]
    assert (m.precision, m.recall, m.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert (m.precision_macro, m.precision_weighted, m.precision_micro) == pytest.approx(((2 / 3 + 4 / 5) / 2, (3 * 2 / 3 + 5 * 4 / 5) / 8, 6 / 8))
    # 7 of 28 pairs lie together in both groupings, 13 in each of them.
    assert m.adjusted_rand_score == pytest.approx((7 - 13 * 13 / 28) / (13 - 13 * 13 / 28))
    assert got["one"].adjusted_rand_score == 1 and got["one"].precision is None and got["one"].precision_macro == 0.5


def test_no_rows(spark):
    rows = spark.createDataFrame([], "g string, a double, b double, y double")
    assert reg.grouped_fits(rows, "g", ["a", "b"], "y").filter(F.col("n") > 0).count() == 0
