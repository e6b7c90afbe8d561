"""Base models, searches, the stacked ensemble, PCA of user features and
cold-start imputation, all on MLlib.

Feature tables are built with DataFrame joins on ``item_id`` or ``user_id``
(never by row position). Fitted models are saved under ``models/<job>`` and
reloaded before scoring; predictions go to ``predictions/<job>`` and the
numbers a job reports (holdout errors, importances, trials) to
``reports/<job>``.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Lock, Timer

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.dates import calendar_parts
from dealcast.functions.numeric import clip
from dealcast.operators import forests, learn
from dealcast.operators import ordering as order
from dealcast.operators import periods as per
from dealcast.operators.metrics import class_scores, classification_metrics
from dealcast.operators.quantiles import exact_scalar_quantile
from dealcast.operators.relational import first_per_key
from dealcast.operators.sampling import key_sample_flag
from dealcast.plans import predictions as preds_plan
from dealcast.plans.common import load
from dealcast.plans.features import CATEGORICAL, FLAGGED, category_codes
from dealcast.plans.listings import normalized_prices
from dealcast.plans.periods import compute_user_period_features
from dealcast.plans.text import listing_text_features
from dealcast.sources import csv_io, store

LABEL = learn.LABEL
TAB_NUMERIC = ["norm_price_log", "item_seq_number"]
TAB_FLAGS = [f"{c}_missing" for c in FLAGGED]
TAB_CATEGORICAL = ["parent_category_name", "category_name", "user_type", "region", "city"]
CAL_FEATURES = ["activation_date_isholiday", "activation_date_wday", "activation_date_yday"]
TEXT_NUMERIC = ["has_desc", "char_len_title", "char_len_desc"]
TEXT_VECTORS = ["tfidf_title", "tfidf_des"]

FOREST_SPACE = {
    "trees": [100, 200, 400],
    "feature_fraction": [round(0.05 * i, 2) for i in range(1, 21)],
    "min_leaf": list(range(1, 21)),
    "bootstrap": [True, False],
}
BOOSTING_SPACE = {
    "rounds": [100, 200, 400],
    "learning_rate": [0.001, 0.01, 0.1, 0.5, 1.0],
    "depth": list(range(1, 11)),
    "min_leaf": list(range(1, 21)),
    "subsample": [round(0.05 * i, 2) for i in range(1, 21)],
    "loss": ["squared", "absolute"],
}


# ---------------------------------------------------------------------------
# Feature tables


def listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and test listings with the tabular and calendar features."""
    t = load(spark, tables_dir, "listings_train", "listings_test")
    rows = per.union_tables(t, tag="split")
    norm = normalized_prices(spark, tables_dir).select("item_id", "norm_price_log")
    return rows.join(norm, "item_id", "left").select(
        "item_id",
        "split",
        "user_id",
        LABEL,
        "activation_date",
        "norm_price_log",
        F.col("item_seq_number").cast("double").alias("item_seq_number"),
        *[F.col(c).isNull().cast("int").alias(f"{c}_missing") for c in FLAGGED],
        *TAB_CATEGORICAL,
        *calendar_parts(F.col("activation_date"), "activation_date"),
    )


def calendar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and test listings with the calendar features alone."""
    rows = per.union_tables(load(spark, tables_dir, "listings_train", "listings_test"), tag="split")
    return rows.select("item_id", "split", LABEL, "activation_date", *calendar_parts(F.col("activation_date"), "activation_date"))


def split_rows(rows: DataFrame):
    """(labelled rows with time positions and holdout flag, test rows, n)."""
    # A model job reads these rows many times (feature fits, every pass of
    # the learner, holdout scoring, the reload check). Writing them once to
    # the checkpoint folder stops each pass from recomputing the joins and
    # windows above, and survives the loss of an executor.
    rows = rows.checkpoint()
    train = rows.filter(F.col("split") == "listings_train")
    test = rows.filter(F.col("split") == "listings_test")
    n = train.count()
    pos = order.holdout_flags(order.with_positions(train, "activation_date", "item_id"), n, 4).checkpoint()
    return pos, test, n


def complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


# (numeric columns, plain columns, columns to indicators, vectors) of each feature set. The first two came before the tabular one.
PLACE_AND_KIND = ["category_name", "user_type", "region"]
FEATURE_SETS = {
    "first": (["price", "norm_price"], ["city_code"], PLACE_AND_KIND, []),
    "second": (["norm_price"], TAB_FLAGS + CAL_FEATURES, PLACE_AND_KIND, []),
    "tabular": (TAB_NUMERIC, TAB_FLAGS, TAB_CATEGORICAL, []),
    "text": ([], TEXT_NUMERIC, [], TEXT_VECTORS),
    "tabular_text": (TAB_NUMERIC, TAB_FLAGS + TEXT_NUMERIC, TAB_CATEGORICAL, TEXT_VECTORS),
}


def tabular_stages(vectors: list[str] = (), numeric_extra: list[str] = ()) -> list:
    return learn.feature_stages(TAB_NUMERIC, TAB_FLAGS + list(numeric_extra), TAB_CATEGORICAL, list(vectors))


def tabular_forest(settings: dict | None = None) -> learn.WideForest:
    s = {"trees": 200, "feature_fraction": 0.2, "min_leaf": 20, "bootstrap": False, **(settings or {})}
    return learn.WideForest(forests.Settings(s["trees"], s["feature_fraction"], s["min_leaf"], s["bootstrap"]))


def tabular_pipeline(settings: dict | None = None, vectors: list[str] = (), numeric_extra: list[str] = ()) -> Pipeline:
    stages = tabular_stages(vectors, numeric_extra)
    return Pipeline(stages=stages + [tabular_forest(settings)])


# ---------------------------------------------------------------------------
# Shared finishing step


def _write_report(spark: SparkSession, job: str, rows: list[tuple], schema: str) -> None:
    store.write_parquet(spark.createDataFrame(rows, schema), store.output_path(spark, "reports", job))


def finish(spark: SparkSession, job: str, model: PipelineModel, test: DataFrame, clip_scores: bool = False) -> DataFrame:
    """Save the model, reload it, check the reloaded model scores ``test``
    exactly as the fitted one, and write its scores as ``predictions/<job>``."""
    path = store.output_path(spark, "models", job)
    before = model.transform(test).select("item_id", F.col("prediction").alias("a"))
    reloaded = learn.save_and_reload(model, path)
    after = reloaded.transform(test).select("item_id", F.col("prediction").alias("b"))
    diff = before.join(after, "item_id").agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()["d"]
    if diff is not None and diff > 1e-12:
        raise RuntimeError(f"{job}: reloaded model scores differ by {diff}")
    score = clip("prediction", 0.0, 1.0) if clip_scores else F.col("prediction")
    out = reloaded.transform(test).select("item_id", score.alias(LABEL))
    return store.write_and_reload(spark, out, f"predictions/{job}")


# ---------------------------------------------------------------------------
# Base models


def _holdout_report(spark, job, model, holdout: DataFrame, train_mean: float, n_train: int) -> tuple:
    scored = model.transform(holdout)
    e = learn.rmse(scored)
    base = learn.constant_rmse(holdout, train_mean)
    rows = [(job, "holdout_rmse", e), (job, "mean_baseline_rmse", base), (job, "train_rows", float(n_train)),
            (job, "holdout_rows", float(holdout.count()))]
    _write_report(spark, job, rows, "job string, metric string, value double")
    return e, base


def fit_tabular(spark: SparkSession, tables_dir: str, extra: DataFrame | None = None, vectors=(), numeric_extra=()):
    rows = listing_rows(spark, tables_dir)
    pos, test, n = split_rows(rows if extra is None else rows.join(extra, "item_id", "left"))
    train = learn.spread(complete(pos.filter(~F.col("is_test")), TAB_NUMERIC + list(numeric_extra)))
    model = tabular_pipeline(vectors=vectors, numeric_extra=numeric_extra).fit(train)
    return model, pos, train, test


def tabular_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main base model: a 200-tree forest (no bootstrap, 0.2 of the features
    per split, 20 rows per leaf) on normalised log price, missing flags,
    sequence number and one-hot categories. Trains on complete labelled rows
    before the time holdout; test rows get training means for missing numbers."""
    model, pos, train, test = fit_tabular(spark, tables_dir)
    _holdout_report(spark, "tabular_model", model, pos.filter(F.col("is_test")), learn.mean_of(train), train.count())
    return finish(spark, "tabular_model", model, test)


def tabular_text_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tabular features plus the text block (lengths, has_desc, TF-IDF
    vectors), joined on item_id, in one forest with the tabular settings."""
    text = listing_text_features(spark, tables_dir).drop("split")
    model, pos, train, test = fit_tabular(spark, tables_dir, text, TEXT_VECTORS, TEXT_NUMERIC)
    _holdout_report(spark, "tabular_text_model", model, pos.filter(F.col("is_test")), learn.mean_of(train), train.count())
    return finish(spark, "tabular_text_model", model, test)


# The calendar features are three low-cardinality integers; trees deeper than
# MLlib's default depth only memorise single days.
CALENDAR_MAX_DEPTH = 5


def calendar_forest(s: dict) -> learn.WideForest:
    return learn.WideForest(forests.Settings(s["trees"], s["feature_fraction"], s["min_leaf"], s["bootstrap"], CALENDAR_MAX_DEPTH))


def _trials_frame(spark, trials: list[learn.Trial]) -> DataFrame:
    best = learn.best_trial(trials).trial
    rows = [(t.trial, learn.settings_text(t.settings), t.mean_cv_r2, t.trial == best) for t in trials]
    return spark.createDataFrame(rows, "trial int, settings string, mean_cv_r2 double, is_best boolean")


def calendar_pipeline(settings: dict) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=CAL_FEATURES, outputCol="features"), calendar_forest(settings)])


def search_calendar_forest(train: DataFrame, n_train: int, n: int, seed: int) -> list[learn.Trial]:
    """Random search of calendar forests over expanding time folds of positioned training rows."""
    stages = [VectorAssembler(inputCols=CAL_FEATURES, outputCol="features")]
    return learn.forest_search(train, n_train, stages, calendar_forest, learn.draw_settings(FOREST_SPACE, n, seed))


def activation_date_model(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    """Forest on the activation-date calendar parts, tuned by a seeded random
    search over expanding time folds of the rows before the time holdout."""
    pos, test, n_all = split_rows(calendar_rows(spark, tables_dir))
    cast = [F.col(c).cast("double").alias(c) for c in CAL_FEATURES]
    train = pos.filter(~F.col("is_test")).select("item_id", "position", LABEL, *cast)
    holdout = pos.filter(F.col("is_test")).select("item_id", LABEL, *cast)
    test = test.select("item_id", *cast)
    n_train = n_all - n_all // 5
    trials = search_calendar_forest(train, n_train, n, seed)
    model = calendar_pipeline(learn.best_trial(trials).settings).fit(learn.spread(train))
    store.write_parquet(_trials_frame(spark, trials), store.output_path(spark, "reports", "activation_date_model_trials"))
    imp = learn.named_importances(model, train)
    store.write_parquet(
        spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(imp)], "rank int, feature string, importance double"),
        store.output_path(spark, "reports", "activation_date_model_importances"),
    )
    _holdout_report(spark, "activation_date_model", model, holdout, learn.mean_of(train), n_train)
    return finish(spark, "activation_date_model", model, test)


def _tabular_search_rows(spark, tables_dir):
    pos, test, n = split_rows(listing_rows(spark, tables_dir))
    return complete(pos, TAB_NUMERIC), test, n


def random_search_forest(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    """Seeded random search over forest settings on the tabular features,
    ranked by mean R2 over three expanding time folds; the best setting is
    refitted on all rows and saved."""
    rows, _, n_all = _tabular_search_rows(spark, tables_dir)
    draws = learn.draw_settings(FOREST_SPACE, n, seed)
    trials = learn.forest_search(rows, n_all, tabular_stages(), tabular_forest, draws)
    best = learn.best_trial(trials)
    model = tabular_pipeline(best.settings).fit(learn.spread(rows))
    model.write().overwrite().save(store.output_path(spark, "models", "random_search_forest"))
    return store.write_and_reload(spark, _trials_frame(spark, trials), "reports/random_search_forest")


def random_search_boosting(spark: SparkSession, tables_dir: str, n: int = 7, seed: int = 0) -> DataFrame:
    """Seeded random search over boosted-tree settings on the tabular
    features, ranked by mean R2 over three expanding time folds; the best
    setting is refitted on all rows, scores listings_test and is saved."""
    rows, test, n_all = _tabular_search_rows(spark, tables_dir)
    draws = learn.draw_settings(BOOSTING_SPACE, n, seed)
    trials = learn.boosting_search(rows, n_all, tabular_stages(), draws)
    model = learn.fit_boosting(rows, tabular_stages(), learn.best_trial(trials).settings)
    finish(spark, "random_search_boosting", model, test)
    return store.write_and_reload(spark, _trials_frame(spark, trials), "reports/random_search_boosting")


def boosting_staged_loss(spark: SparkSession, tables_dir: str, rounds: int = 500) -> DataFrame:
    """Train and test MSE of boosted regression trees (500 rounds, depth 4,
    rate 0.01, squared loss, starting from the training mean) after every
    round, on a seeded 75/25 split."""
    pos, _, _ = split_rows(listing_rows(spark, tables_dir))
    rows = complete(pos, TAB_NUMERIC).withColumn("is_split_test", key_sample_flag("item_id", 0.25, 0))
    feats = Pipeline(stages=learn.feature_stages(TAB_NUMERIC, TAB_FLAGS, TAB_CATEGORICAL)).fit(
        rows.filter(~F.col("is_split_test"))
    )
    data = feats.transform(rows).select("features", LABEL, "is_split_test").checkpoint()
    fit = learn.shrunk_boosting(data, "is_split_test", 0.01, 4, max_rounds=rounds, patience=None)
    out = [(i + 1, float(a) ** 2, float(b) ** 2) for i, (a, b) in enumerate(fit.history)]
    return store.write_and_reload(
        spark, spark.createDataFrame(out, "round int, train_mse double, test_mse double"), "reports/boosting_staged_loss"
    )


def text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and test listings with the vector of their text block."""
    asm = VectorAssembler(inputCols=TEXT_NUMERIC + TEXT_VECTORS, outputCol="features")
    labels = load(spark, tables_dir, "listings_train")["listings_train"].select("item_id", F.lit("listings_train").alias("split"), LABEL)
    return asm.transform(listing_text_features(spark, tables_dir)).select("item_id", "split", "features").join(labels, ["item_id", "split"], "left")


def text_model(spark: SparkSession, tables_dir: str, learning_rate: float = 0.3, depth: int = 6,
               min_leaf: int = 20) -> DataFrame:
    """Early-stopped boosted trees on the text block, trained on an 80/20
    seeded split of labelled listings; clipped scores of listings_test are
    written as a submission file. Boosting starts from the training mean and
    shrinks every tree by the learning rate; it stops 25 rounds after the
    best validation RMSE and scores with the trees up to that round."""
    rows = text_rows(spark, tables_dir).checkpoint()
    lab = rows.filter(F.col("split") == "listings_train").withColumn("is_valid", key_sample_flag("item_id", 0.2, 0))
    fit = learn.shrunk_boosting(lab, "is_valid", learning_rate, depth, min_leaf=min_leaf)
    base = learn.constant_rmse(lab.filter(F.col("is_valid")), learn.mean_of(lab.filter(~F.col("is_valid"))))
    _write_report(
        spark, "text_model",
        [("text_model", "train_rmse", fit.train_rmse), ("text_model", "validation_rmse", fit.valid_rmse),
         ("text_model", "best_round", float(fit.best_round)), ("text_model", "rounds_grown", float(fit.rounds)),
         ("text_model", "mean_baseline_rmse", base)],
        "job string, metric string, value double",
    )
    test = rows.filter(F.col("split") == "listings_test")
    sub = fit.transform(test).select("item_id", clip("prediction", 0.0, 1.0).alias(LABEL))
    path = store.output_path(spark, "submissions", "text_model")
    csv_io.write_csv(sub, path, single_file=True)
    return csv_io.read_csv(spark, path, preds_plan.SUBMISSION_SCHEMA)


def stacked_ensemble(spark: SparkSession, tables_dir: str, seed: int = 45) -> DataFrame:
    """A 20-tree forest over the four base scores (a missing score takes that
    model's mean over labelled items), evaluated on a seeded 75/25 split and
    applied to listings_test, clipped to [0, 1]."""
    m = preds_plan.prediction_matrix(spark, tables_dir)
    models = list(preds_plan.BASE_MODELS)
    means = m.filter(F.col("split") == "listings_train").agg(*[F.avg(c).alias(c) for c in models]).first().asDict()
    filled = m.select("item_id", "split", *[F.coalesce(F.col(c), F.lit(means[c] or 0.0)).alias(c) for c in models])
    labels = load(spark, tables_dir, "listings_train")["listings_train"].select("item_id", LABEL)
    lab = filled.filter(F.col("split") == "listings_train").join(labels, "item_id").withColumn(
        "is_test", key_sample_flag("item_id", 0.25, seed)
    )
    train, held = lab.filter(~F.col("is_test")), lab.filter(F.col("is_test"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=models, outputCol="features"),
                            learn.forest(20, 1.0, 1, True, max_depth=10, seed=seed)])
    model = pipe.fit(learn.spread(train))
    rows = [("stacked_ensemble", "stack_rmse", learn.rmse(model.transform(held))),
            ("stacked_ensemble", "mean_baseline_rmse", learn.constant_rmse(held, learn.mean_of(train)))]
    rows += [("stacked_ensemble", f"{c}_rmse", learn.rmse(held, pred=c)) for c in models]
    _write_report(spark, "stacked_ensemble", rows, "job string, metric string, value double")
    test = filled.filter(F.col("split") == "listings_test")
    return finish(spark, "stacked_ensemble", model, test, clip_scores=True)


# ---------------------------------------------------------------------------
# User features: PCA and cold start


def pca_fit(df: DataFrame, cols: list[str], k: int = 4):
    """Means and the top-k unit eigenvectors of the covariance of ``cols``,
    from one aggregate of first and second moments; each component is signed
    so that its largest-magnitude entry is positive."""
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    r = df.agg(*aggs).first()
    p = len(cols)
    mean = np.array([r[f"m{i}"] for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    idx = np.argsort(vals)[::-1][:k]
    comps = vecs[:, idx].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return mean, comps


def pca_project(df: DataFrame, cols: list[str], mean, comps, key: str, prefix: str = "pc_") -> DataFrame:
    """Centred rows dotted with each component, as plain column arithmetic."""
    out = []
    for j, comp in enumerate(comps):
        e = F.lit(0.0)
        for i, c in enumerate(cols):
            e = e + (F.col(c) - F.lit(float(mean[i]))) * F.lit(float(comp[i]))
        out.append(e.alias(f"{prefix}{j}"))
    return df.select(key, *out)


def pca_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != "user_id" and "yday" not in c]


def user_feature_pca(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four principal components of the user period features (without the
    day-of-year columns), centred but not scaled. The centring and the
    components are saved as ``models/user_feature_pca``."""
    feats = compute_user_period_features(spark, tables_dir)
    feats = store.write_and_reload(spark, feats, "models/user_feature_pca_input")
    cols = pca_columns(feats)
    mean, comps = pca_fit(feats, cols, k)
    model_rows = [(c, float(mean[i]), *[float(comps[j][i]) for j in range(k)]) for i, c in enumerate(cols)]
    schema = "feature string, mean double, " + ", ".join(f"pc_{j} double" for j in range(k))
    store.write_parquet(spark.createDataFrame(model_rows, schema), store.output_path(spark, "models", "user_feature_pca"))
    return pca_project(feats, cols, mean, comps, "user_id")


def cold_start_user_components(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four history components for every labelled or test user: users with
    period history keep their PCA values; for the others each component is
    predicted by a 30-tree forest (depth 4, at least 40 users per leaf) from
    the user's first listing (category codes and filled normalised log price)."""
    pcs = user_feature_pca(spark, tables_dir, k)
    codes = category_codes(spark, tables_dir)
    norm = normalized_prices(spark, tables_dir).select("item_id", "norm_price_log_filled")
    t = load(spark, tables_dir, "listings_train", "listings_test")
    rows = per.union_tables({n: v.select("item_id", "user_id", "activation_date") for n, v in t.items()})
    first = first_per_key(
        rows, "user_id", [F.col("activation_date").isNull(), F.col("activation_date"), F.col("item_id")], ["item_id"]
    ).select("user_id", "item_id")
    code_cols = [f"{c}_code" for c in CATEGORICAL]
    feats = first.join(codes, "item_id", "left").join(norm, "item_id", "left").select(
        "user_id", *[F.col(c).cast("double").alias(c) for c in code_cols], "norm_price_log_filled"
    )
    fcols = code_cols + ["norm_price_log_filled"]
    known = learn.spread(feats.join(pcs, "user_id", "inner").withColumn("is_holdout", key_sample_flag("user_id", 0.2, 0)).checkpoint(), "user_id")
    known = known.cache()
    targets = [f"pc_{j}" for j in range(k)]

    def pipe(target):
        return Pipeline(stages=[VectorAssembler(inputCols=fcols, outputCol="features"),
                                learn.forest(30, 1.0, 40, True, max_depth=4, seed=0, label=target)])

    fit_part, hold = known.filter(~F.col("is_holdout")), known.filter(F.col("is_holdout"))
    report = []
    for tgt in targets:
        m = pipe(tgt).fit(fit_part)
        scored = m.transform(hold)
        mse = scored.agg(F.avg(F.pow(F.col(tgt) - F.col("prediction"), 2))).first()[0]
        base = hold.agg(F.avg(F.pow(F.col(tgt) - F.lit(learn.mean_of(fit_part, tgt)), 2))).first()[0]
        report += [("cold_start_user_components", f"{tgt}_holdout_mse", mse),
                   ("cold_start_user_components", f"{tgt}_mean_baseline_mse", base)]
    _write_report(spark, "cold_start_user_components", report, "job string, metric string, value double")
    unknown = feats.join(pcs.select("user_id"), "user_id", "left_anti")
    predicted = unknown.select("user_id", *fcols)
    for tgt in targets:
        m = pipe(tgt).fit(known)
        predicted = m.transform(predicted).withColumnRenamed("prediction", tgt).drop("features")
    known.unpersist()
    have = feats.select("user_id").join(pcs, "user_id", "inner").withColumn("imputed", F.lit(False))
    imputed = predicted.select("user_id", *targets).withColumn("imputed", F.lit(True))
    return store.write_and_reload(spark, have.unionByName(imputed), "cold_start_user_components")


def periods_pipeline(k: int = 4) -> Pipeline:
    """Thirty shallow trees with at least a tenth of the rows in a leaf: an owner's history says little about one listing,
    and deeper trees only remember single owners."""
    forest = learn.forest(30, 1.0, 1, True, max_depth=3, seed=13).setMinWeightFractionPerNode(0.1)
    return Pipeline(stages=[VectorAssembler(inputCols=[f"pc_{j}" for j in range(k)], outputCol="features"), forest])


def periods_model(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The periods base model: a 30-tree forest predicting deal probability
    from the owner's four history components (PCA of the user period
    features; predicted from the first listing for owners without history).
    Trains on labelled listings before the time holdout whose owners have real
    history, reports the holdout RMSE, and scores listings_test."""
    comps = cold_start_user_components(spark, tables_dir, k)
    pos, test, n = split_rows(listing_rows(spark, tables_dir))
    labelled = pos.select("item_id", "user_id", LABEL, "is_test").join(comps, "user_id", "inner")
    train = labelled.filter(~F.col("is_test") & ~F.col("imputed"))
    holdout = labelled.filter(F.col("is_test"))
    model = periods_pipeline(k).fit(learn.spread(train))
    _holdout_report(spark, "periods_model", model, holdout, learn.mean_of(train), train.count())
    scored_rows = test.select("item_id", "user_id").join(comps, "user_id", "inner")
    return finish(spark, "periods_model", model, scored_rows)


# ---------------------------------------------------------------------------
# Scoring with a saved model


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the tabular model, then reload it in a new session and
    score listings_test; the reloaded scores must equal the fitted model's to
    1e-12, and a second reload must score the same again."""
    model, _, _, test = fit_tabular(spark, tables_dir)
    rows = store.output_path(spark, "reports", "score_with_saved_model_rows")
    store.write_parquet(test, rows)
    path = store.output_path(spark, "models", "score_with_saved_model")
    model.write().overwrite().save(path)
    scores = [model.transform(spark.read.parquet(rows))]
    for _ in range(2):
        session = spark.newSession()
        scores.append(PipelineModel.read().session(session).load(path).transform(session.read.parquet(rows)))
    before, *after = (s.select("item_id", F.col("prediction").alias(LABEL)) for s in scores)
    for s in after:
        d = before.join(s.withColumnRenamed(LABEL, "again"), "item_id").agg(F.max(F.abs(F.col(LABEL) - F.col("again")))).first()[0]
        if d is not None and d > 1e-12:
            raise RuntimeError(f"reloaded model scores differ by {d}")
    return after[-1]


# ---------------------------------------------------------------------------
# Automatic model search

REGRESSION_MODES = ("regressor", "regression", "regress")
CLASSIFICATION_MODES = ("classifier", "classification", "classify")


def _family_space(classification: bool):
    label = "deal_class" if classification else LABEL
    if classification:
        return label, {
            "logistic_regression": lambda r: LogisticRegression(labelCol=label, regParam=r.choice([0.0, 0.01, 0.1, 1.0]),
                                                                elasticNetParam=r.choice([0.0, 0.5, 1.0]), maxIter=50),
            "decision_tree": lambda r: DecisionTreeClassifier(labelCol=label, maxDepth=int(r.randint(1, 11)),
                                                              minInstancesPerNode=int(r.randint(1, 21))),
            "random_forest": lambda r: RandomForestClassifier(labelCol=label, numTrees=int(r.choice([20, 50, 100])),
                                                              maxDepth=int(r.randint(2, 11)),
                                                              minInstancesPerNode=int(r.randint(1, 21))),
            "gradient_boosting": lambda r: GBTClassifier(labelCol=label, maxIter=int(r.choice([10, 20, 40])),
                                                         stepSize=float(r.choice([0.01, 0.1, 0.5])),
                                                         maxDepth=int(r.randint(1, 6))),
        }
    return label, {
        "linear_regression": lambda r: LinearRegression(labelCol=label, regParam=float(r.choice([0.0, 0.001, 0.01, 0.1])),
                                                        elasticNetParam=float(r.choice([0.0, 0.5, 1.0]))),
        "decision_tree": lambda r: DecisionTreeRegressor(labelCol=label, maxDepth=int(r.randint(1, 11)),
                                                         minInstancesPerNode=int(r.randint(1, 21))),
        "random_forest": lambda r: learn.forest(int(r.choice([20, 50, 100])), float(r.choice([0.2, 0.5, 1.0])),
                                                int(r.randint(1, 21)), bool(r.randint(2)), max_depth=int(r.randint(2, 11))),
        "gradient_boosting": lambda r: learn.boosting(int(r.choice([10, 20, 40])), float(r.choice([0.01, 0.1, 0.5])),
                                                      int(r.randint(1, 6))),
    }


def _candidate_text(family: str, est) -> str:
    params = {p.name: v for p, v in est.extractParamMap().items()
              if p.name in ("regParam", "elasticNetParam", "maxDepth", "minInstancesPerNode", "numTrees",
                            "featureSubsetStrategy", "bootstrap", "maxIter", "stepSize")}
    return f"{family}(input_matrix, " + ", ".join(f"{k}={params[k]}" for k in sorted(params)) + ")"


def _score(df: DataFrame, scoring: str, label: str) -> float | None:
    y, p = F.col(label), F.col("prediction")
    if scoring == "r2":
        return learn.r2(df, label=label)
    if scoring == "neg_mean_squared_error":
        return -df.agg(F.avg(F.pow(y - p, 2))).first()[0]
    if scoring == "neg_mean_absolute_error":
        return -df.agg(F.avg(F.abs(y - p))).first()[0]
    if scoring == "neg_median_absolute_error":
        return -exact_scalar_quantile(df.select(F.abs(y - p).alias("_ae")), "_ae", 0.5)
    if scoring in CLASS_SCORERS:
        pairs = df.select(F.lit(0).alias("model"), y.alias("y"), vector_to_array("probability")[1].alias("score"))
        ranking = scoring in ("accuracy", "balanced_accuracy", "roc_auc", "average_precision")
        return (classification_metrics if ranking else class_scores)(pairs).first()[scoring]
    raise preds_plan.UnknownScorer(f"unsupported scorer for the search: {scoring}")


CLASS_SCORERS = ("accuracy", "balanced_accuracy", "roc_auc", "average_precision", "adjusted_rand_score",
                 *[f"{name}{form}" for name in ("precision", "recall", "f1") for form in ("", "_macro", "_weighted", "_micro")])
SEARCH_SCORERS = {
    False: ("r2", "neg_mean_squared_error", "neg_mean_absolute_error", "neg_median_absolute_error"),
    True: CLASS_SCORERS,
}


def auto_model_search(
    spark: SparkSession,
    tables_dir: str,
    mode: str = "regression",
    scoring: str | None = None,
    max_time_mins: float = 2.0,
    k: int = 3,
    seed: int = 23,
    parallelism: int = 8,
) -> DataFrame:
    """Time-boxed random search over model families (linear, tree, forest,
    boosted) and their settings, for regression or classification (deal when
    the label is at least 0.5).

    Candidates are drawn and scored on expanding time folds until time is up; fits that still run
    then are cancelled. Every trial is recorded, with the error of one that failed. The best candidate is
    refitted on all rows before the time holdout, scored on the holdout and saved."""
    m = mode.lower()
    if m not in REGRESSION_MODES + CLASSIFICATION_MODES:
        raise ValueError(f"mode {mode!r} is not one of {', '.join(REGRESSION_MODES + CLASSIFICATION_MODES)}")
    classification = m in CLASSIFICATION_MODES
    scoring = scoring or ("accuracy" if classification else "r2")
    if scoring not in SEARCH_SCORERS[classification]:
        raise preds_plan.UnknownScorer(f"a {m} search scores by {', '.join(SEARCH_SCORERS[classification])}, not by {scoring}")
    label, space = _family_space(classification)
    rows, _, n_all = _tabular_search_rows(spark, tables_dir)
    rows = rows.withColumn("deal_class", (F.col(LABEL) >= 0.5).cast("double"))
    known, holdout = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    folds = learn.fold_vectors(known, n_all - n_all // 5, tabular_stages(), k, (LABEL, "deal_class"))
    rng, families, draw = np.random.RandomState(seed), sorted(space), Lock()
    deadline, tag, trials = time.time() + 60 * max_time_mins, f"search-{uuid.uuid4().hex}", []

    def search():
        spark.sparkContext.addJobTag(tag)
        while time.time() < deadline:
            with draw:
                family = families[rng.randint(len(families))]
                trial = {"trial_id": len(trials), "family": family, "model": space[family](rng), "score": None, "error": None}
                trials.append(trial)
            began = time.time()
            try:
                scores = [_score(trial["model"].fit(train).transform(test), scoring, label) for train, test in folds]
                trial["score"] = None if None in scores else float(np.mean(scores))
            except Exception as e:
                trial["error"] = "out of time" if time.time() >= deadline else str(e)[:500]
            trial["seconds"] = time.time() - began

    stop = Timer(max(0.0, deadline - time.time()), lambda: spark.sparkContext.cancelJobsWithTag(tag))
    stop.start()
    with ThreadPoolExecutor(max_workers=parallelism) as ex:
        for done in [ex.submit(search) for _ in range(parallelism)]:
            done.result()
    stop.cancel()
    for train, _ in folds:
        train.unpersist()
    best = max((t for t in trials if t["score"] is not None), key=lambda t: (t["score"], -t["trial_id"]), default=None)
    held_out = None
    if best is not None:
        model = Pipeline(stages=[*tabular_stages(), best["model"]]).fit(learn.spread(known))
        held_out = _score(model.transform(holdout), scoring, label)
        model.write().overwrite().save(store.output_path(spark, "models", "auto_model_search"))
    out = [(t["trial_id"], 0, scoring, t["family"], _candidate_text(t["family"], t["model"]), t["score"], t["seconds"], t["error"],
            t is best, held_out if t is best else None) for t in trials]
    schema = ("trial_id bigint, search_id bigint, scoring string, family string, candidate string, "
              "cv_score double, seconds double, error string, is_best boolean, holdout_score double")
    return store.write_and_reload(spark, spark.createDataFrame(out, schema), "reports/auto_model_search")
