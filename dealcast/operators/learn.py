"""Model fitting helpers over MLlib: pipelines for listing features, holdout
scoring, seeded random search over expanding time-series folds, and model
persistence.

Every fit is a distributed MLlib job. Searches run their (setting, fold) fits
on a small thread pool so that independent Spark jobs share the cluster; the
fold table is persisted once and reused by every fit.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.operators import boosting as boosting_trees
from dealcast.operators import forests
from dealcast.operators.ordering import fold_roles
from dealcast.sources import store

LABEL = "deal_probability"


def spread(df: DataFrame, key: str = "item_id") -> DataFrame:
    """Training rows dealt out by ``key`` and sorted by it.

    MLlib's tree learners make one task per partition in each pass and draw their samples by
    partition, so a model depends on how its rows lie. Here that follows from the rows alone: the number
    of partitions grows with the square root of their number, and neither the cluster's size nor
    earlier shuffles matter."""
    n = max(1, math.isqrt(df.count()) // 20)
    return df.repartition(n, key).sortWithinPartitions(key)


def feature_stages(numeric: list[str], flags: list[str], categorical: list[str], vectors: list[str] = ()) -> list:
    """Mean imputation of numeric columns (fitted on training rows), one-hot
    indicators of categorical levels seen in training (null or unseen: all
    zeros), and one assembled ``features`` vector."""
    stages: list = []
    num_out = [f"{c}__f" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=num_out, strategy="mean"))
    oh_out = []
    if categorical:
        idx = [f"{c}__i" for c in categorical]
        oh_out = [f"{c}__oh" for c in categorical]
        stages.append(
            StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc")
        )
        # The last index is the bucket for null and unseen values; dropping it
        # leaves one indicator per training level.
        stages.append(OneHotEncoder(inputCols=idx, outputCols=oh_out, dropLast=True))
    stages.append(VectorAssembler(inputCols=num_out + list(flags) + oh_out + list(vectors), outputCol="features"))
    return stages


def forest(num_trees: int = 200, feature_fraction: float = 0.2, min_leaf: int = 20, bootstrap: bool = False,
           max_depth: int = 12, seed: int = 0, label: str = LABEL) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=label,
        featuresCol="features",
        numTrees=num_trees,
        featureSubsetStrategy=str(feature_fraction) if feature_fraction < 1 else "all",
        minInstancesPerNode=min_leaf,
        bootstrap=bootstrap,
        subsamplingRate=1.0,
        maxDepth=max_depth,
        maxMemoryInMB=256,  # of each running task, beside the cached rows
        cacheNodeIds=True,
        seed=seed,
    )


class WideForest(Estimator):
    """A regression forest for many features that are mostly zero, or few that repeat. Fits to MLlib's model."""

    def __init__(self, settings: forests.Settings, label: str = LABEL):
        super().__init__()
        self.settings, self.label = settings, label

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        blocks, shared = forests.binned_rows(dataset.select("features", F.col(self.label).cast("double"), F.lit(False)))
        levels, *states = forests.grow(blocks, shared, self.settings)
        for stored in filter(None, (*states, blocks)):
            stored.unpersist()
        return forest_model(dataset.sparkSession, forests.grown_trees(levels, self.settings.trees), shared.value)


def forest_model(spark: SparkSession, trees: list[boosting_trees.Tree], bins: boosting_trees.Bins) -> RandomForestRegressionModel:
    """Trees as MLlib's forest.

    A forest of single leaves is saved, its table of nodes is replaced by that of the trees, and tasks put the trees together when it is
    loaded. Making every node by a call from here would take minutes for millions of them."""
    name = f"forest_{uuid.uuid4().hex[:12]}"
    path = store.output_path(spark, "forests", name)
    leaves = java_trees([boosting_trees.Tree(value=[0.0]) for _ in trees], bins)
    jmodel = spark.sparkContext._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel(name, leaves, len(bins.first))
    jmodel.set(jmodel.numTrees(), len(trees))
    RandomForestRegressionModel(jmodel).setFeaturesCol("features").setPredictionCol("prediction").save(path)
    store.write_parquet(node_rows(spark, trees, bins), f"{path}/data")
    return RandomForestRegressionModel.load(path)


def node_rows(spark: SparkSession, trees: list[boosting_trees.Tree], bins: boosting_trees.Bins) -> DataFrame:
    """The nodes of all trees as MLlib stores them."""
    sizes = [len(t.value) for t in trees]

    def column(name: str, kind: type) -> np.ndarray:
        return np.fromiter(chain.from_iterable(getattr(t, name) for t in trees), kind, sum(sizes))

    feature, left = column("feature", np.int32), column("left", np.int32)
    inner = feature >= 0
    nodes = spark.createDataFrame(pa.table({
        "tree": np.repeat(np.arange(len(trees), dtype=np.int32), sizes), "id": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
        "value": column("value", float), "count": column("count", float), "gain": np.where(inner, column("gain", float), -1.0),
        "feature": feature, "left": np.where(inner, left, -1), "right": np.where(inner, left + 1, -1),
        "threshold": bins.end[np.where(inner, column("cut", np.int64), 0)].astype(float)}))
    none = F.lit(0.0)
    threshold = F.when(F.col("feature") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    return nodes.select(F.col("tree").alias("treeID"), F.struct(
        "id", F.col("value").alias("prediction"), none.alias("impurity"), F.array("count", none, none).alias("impurityStats"), F.col("count").cast("long").alias("rawCount"),
        "gain", F.col("left").cast("int").alias("leftChild"), F.col("right").cast("int").alias("rightChild"), split.alias("split")).alias("nodeData"))


def boosting(rounds: int, learning_rate: float, depth: int, min_leaf: int = 1, subsample: float = 1.0,
             loss: str = "squared", seed: int = 0, label: str = LABEL, validation_col: str | None = None) -> GBTRegressor:
    g = GBTRegressor(
        labelCol=label,
        featuresCol="features",
        maxIter=rounds,
        stepSize=learning_rate,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        subsamplingRate=subsample,
        lossType=loss,
        maxMemoryInMB=1024,
        seed=seed,
    )
    if validation_col:
        g.setValidationIndicatorCol(validation_col)
    return g


def rmse(df: DataFrame, pred: str = "prediction", label: str = LABEL) -> float | None:
    r = df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(pred), 2))).alias("e")).first()
    return r["e"]


def constant_rmse(df: DataFrame, value: float, label: str = LABEL) -> float | None:
    r = df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(value), 2))).alias("e")).first()
    return r["e"]


def r2(df: DataFrame, pred: str = "prediction", label: str = LABEL) -> float | None:
    r = df.agg(
        F.sum(F.pow(F.col(label) - F.col(pred), 2)).alias("sse"), (F.var_pop(label) * F.count(F.lit(1))).alias("sst")
    ).first()
    return None if not r["sst"] else 1.0 - r["sse"] / r["sst"]


def mean_of(df: DataFrame, col: str = LABEL) -> float | None:
    return df.agg(F.avg(col).alias("m")).first()["m"]


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def feature_names(assembled: DataFrame, column: str = "features") -> list[str]:
    """Names of a feature vector's entries, from the attributes that its assembler left in the schema.

    Indicators are named ``<column>_<level>``, imputed numbers like the column they come from."""
    groups = assembled.schema[column].metadata["ml_attr"]["attrs"].values()
    attributes = sorted((a for group in groups for a in group), key=lambda a: a["idx"])
    return [re.sub(r"^(\w+?)__(?:f$|oh(?=_))", r"\1", a["name"]) for a in attributes]


def named_importances(model: PipelineModel, rows: DataFrame) -> list[tuple[str, float]]:
    """Each feature's share in the final tree ensemble's reduction of squared error, largest first, ties by
    name. ``rows`` is any table that the model can score; only its columns matter."""
    names = feature_names(PipelineModel(model.stages[:-1]).transform(rows))
    shares = model.stages[-1].featureImportances.toArray()
    return sorted(zip(names, map(float, shares), strict=True), key=lambda p: (-p[1], p[0]))


@dataclass
class Trial:
    trial: int
    settings: dict
    mean_cv_r2: float | None


def settings_text(s: dict) -> str:
    return ", ".join(f"{k}={json.dumps(v)}" for k, v in s.items())


def draw_settings(space: dict[str, list], n: int, seed: int) -> list[dict]:
    """``n`` seeded draws, each value chosen uniformly from its list."""
    rng = np.random.RandomState(seed)
    out = []
    for _ in range(n):
        d = {}
        for k, values in space.items():
            v = values[rng.randint(len(values))]
            d[k] = v.item() if hasattr(v, "item") else v
        out.append(d)
    return out


def fold_vectors(positioned: DataFrame, n_rows: int, features: list, k: int, labels: tuple[str, ...] = (LABEL,)) -> list[tuple]:
    """(training, test) vectors of ``k`` expanding folds: fold i trains on positions before its test block only.

    The feature stages are fitted once per fold, on its training rows, so no statistic sees the future."""
    rows = fold_roles(positioned, n_rows, k)
    folds = []
    for fold in range(k):
        part = rows.filter(F.col("fold") == fold)
        fitted = Pipeline(stages=features).fit(part.filter(F.col("role") == "train"))
        vectors = fitted.transform(part).select("item_id", "role", *labels, "features").checkpoint()
        train = spread(vectors.filter(F.col("role") == "train")).persist(StorageLevel.MEMORY_AND_DISK)
        folds.append((train, vectors.filter(F.col("role") == "test")))
    return folds


def forest_search(positioned: DataFrame, n_rows: int, features: list, make_forest, draws: list[dict], k: int = 3, parallelism: int = 8) -> list[Trial]:
    """Mean R2 of each forest setting over ``k`` expanding folds. All settings share a fold's binned rows, and large forests start first."""
    jobs = sorted(range(len(draws)), key=lambda i: -draws[i]["trees"])
    found: dict[int, list] = {i: [] for i in jobs}
    for train, test in fold_vectors(positioned, n_rows, features, k):
        rows = train.withColumn("_v", F.lit(False)).unionByName(test.withColumn("_v", F.lit(True)))
        dealt = rows.repartition(-(-rows.count() // forests.BLOCK_ROWS) or 1, "item_id").sortWithinPartitions("item_id")
        blocks, shared = forests.binned_rows(dealt.select("features", F.col(LABEL).cast("double"), "_v"))
        train.unpersist()
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for i, score in zip(jobs, pool.map(lambda i: forests.held_out_r2(blocks, shared, make_forest(draws[i]).settings), jobs), strict=True):
                found[i].append(score)
        blocks.unpersist()
    return [Trial(i, d, None if None in found[i] else float(np.mean(found[i]))) for i, d in enumerate(draws)]


def boosting_settings(s: dict, seed: int = 0) -> boosting_trees.Settings:
    """Settings as MLlib's boosting has them: the first tree fits the label itself, and later ones follow the gradient, which is twice the error for squared loss."""
    rate = s["learning_rate"] * (2 if s["loss"] == "squared" else 1)
    return boosting_trees.Settings(s["rounds"], rate, s["depth"], s["min_leaf"], s["loss"], s["subsample"], first_rate=1.0, seed=seed)


def boosting_search(positioned: DataFrame, n_rows: int, features: list, draws: list[dict], k: int = 3) -> list[Trial]:
    """Mean R2 of each boosting setting over ``k`` expanding folds. All settings grow side by side on a fold's vectors."""
    settings = [boosting_settings(d) for d in draws]

    def scored(fold) -> list[float | None]:
        train, test = fold
        rows = train.withColumn("_v", F.lit(False)).unionByName(test.withColumn("_v", F.lit(True)))
        fits, _ = boosting_trees.boost(rows.select("features", F.col(LABEL).cast("double"), "_v"), settings, mean_of(train))
        spread_of_labels = test.agg(F.var_pop(LABEL)).first()[0]
        return [1 - fit.errors[-1][1] ** 2 / spread_of_labels if spread_of_labels else None for fit in fits]

    folds = fold_vectors(positioned, n_rows, features, k)
    try:
        with ThreadPoolExecutor(max_workers=k) as pool:
            by_fold = list(pool.map(scored, folds))
    finally:
        for train, _ in folds:
            train.unpersist()
    return [Trial(i, d, None if None in found else float(np.mean(found))) for i, (d, found) in enumerate(zip(draws, zip(*by_fold, strict=True), strict=True))]


def fit_boosting(rows: DataFrame, features: list, s: dict) -> PipelineModel:
    """Feature stages and boosted trees fitted to all ``rows``."""
    stages = Pipeline(stages=features).fit(rows)
    vectors = stages.transform(rows).select("features", F.col(LABEL).cast("double"), F.lit(False)).checkpoint()
    (fit,), bins = boosting_trees.boost(vectors, [boosting_settings(s)], mean_of(rows))
    return PipelineModel([*stages.stages, tree_ensemble(fit, bins, len(fit.trees), "prediction")])


def best_trial(trials: list[Trial]) -> Trial:
    scored = [t for t in trials if t.mean_cv_r2 is not None]
    return max(scored, key=lambda t: (t.mean_cv_r2, -t.trial)) if scored else trials[0]


@dataclass
class ShrunkBoosting:
    """Boosted regression trees up to the best round, as one model that can be saved."""

    model: PipelineModel
    best_round: int
    rounds: int
    train_rmse: float | None
    valid_rmse: float | None
    history: list

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def java_trees(trees: list[boosting_trees.Tree], bins: boosting_trees.Bins):
    """Trees as an array of MLlib's."""
    sc = SparkContext.getOrCreate()
    ml, array = sc._jvm.org.apache.spark.ml, SparkContext._gateway.new_array
    variance, leaf, inner, cut = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator, ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    counted: dict[float, object] = {}

    def statistics(count: float):
        if count not in counted:
            sums = array(sc._jvm.double, 3)
            sums[0] = count
            counted[count] = variance(sums, int(count))
        return counted[count]

    out = array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for k, t in enumerate(trees):
        nodes: dict[int, object] = {}
        for i in reversed(range(len(t.value))):  # children come after their parents
            if t.feature[i] < 0:
                nodes[i] = leaf(t.value[i], 0.0, statistics(t.count[i]))
            else:
                split = cut(t.feature[i], float(bins.end[t.cut[i]]))
                nodes[i] = inner(t.value[i], 0.0, t.gain[i], nodes.pop(t.left[i]), nodes.pop(t.left[i] + 1), split, statistics(t.count[i]))
        out[k] = ml.regression.DecisionTreeRegressionModel(f"tree_{uuid.uuid4().hex[:12]}", nodes[0], len(bins.first))
    return out


def tree_ensemble(fit: boosting_trees.Fit, bins: boosting_trees.Bins, rounds: int, column: str) -> GBTRegressionModel:
    """The first ``rounds`` trees of a fit as MLlib's model, which can be saved and scores rows in one step. Its first tree is the constant start."""
    sc = SparkContext.getOrCreate()
    jtrees = java_trees([boosting_trees.Tree(value=[fit.start]), *fit.trees[:rounds]], bins)
    jweights = SparkContext._gateway.new_array(sc._jvm.double, rounds + 1)
    for i, weight in enumerate([1.0, *fit.weights[:rounds]]):
        jweights[i] = float(weight)
    jmodel = sc._jvm.org.apache.spark.ml.regression.GBTRegressionModel(f"boosting_{uuid.uuid4().hex[:12]}", jtrees, jweights)
    return GBTRegressionModel(jmodel).setFeaturesCol("features").setPredictionCol(column)


def shrunk_boosting(
    labelled: DataFrame,
    valid_flag: str | None,
    rate: float,
    depth: int,
    max_rounds: int = 1000,
    patience: int | None = 25,
    min_leaf: int = 1,
    label: str = LABEL,
    loss: str = "squared",
) -> ShrunkBoosting:
    """Gradient boosting with shrinkage on every tree, starting from the constant that fits the
    training mean, stopped ``patience`` rounds after the best validation loss. The model keeps the
    trees up to that round; round 0, the constant alone, is the best when no tree gains on it. With
    ``patience`` None (or no ``valid_flag``) every round up to ``max_rounds`` is kept; ``history``
    holds the train and validation RMSE after each round.

    ``loss`` 'squared' fits the label itself. 'logistic' takes the label, which may be fractional, as the share of
    successes: trees add up to log-odds, and scores lie between 0 and 1. A round then takes one
    Newton step: the tree is fitted to gradient / curvature with the curvature as weight, so that a leaf holds the sum of its
    gradients over that of its curvatures.

    The rows are read a few times before the first round, so they should be stored."""
    return shrunk_boosting_by_loss(labelled, valid_flag, rate, depth, [loss], max_rounds, patience, min_leaf, label)[0]


def shrunk_boosting_by_loss(
    labelled: DataFrame,
    valid_flag: str | None,
    rate: float,
    depth: int,
    losses: list[str],
    max_rounds: int = 1000,
    patience: int | None = 25,
    min_leaf: int = 1,
    label: str = LABEL,
) -> list[ShrunkBoosting]:
    """``shrunk_boosting`` for each of the losses. The models grow side by side: they share the binned rows and every pass over them."""
    for loss in losses:
        if loss not in ("squared", "logistic"):
            raise ValueError(f"loss {loss!r} is neither squared nor logistic")
    flag = F.col(valid_flag) if valid_flag else F.lit(False)
    data = labelled.select("features", F.col(label).cast("double").alias("_y"), flag.alias("_v"))
    mean = mean_of(data.filter(~F.col("_v")), "_y")

    def start(loss: str) -> float:
        if loss == "squared":
            return mean
        bounded = min(max(mean, 1e-6), 1 - 1e-6)
        return math.log(bounded / (1 - bounded))

    settings = [boosting_trees.Settings(max_rounds, rate, depth, min_leaf, loss, patience=patience if valid_flag else None) for loss in losses]
    fits, bins = boosting_trees.boost(data, settings, [start(loss) for loss in losses])
    odds = SQLTransformer(statement="SELECT *, 1 / (1 + exp(-log_odds)) AS prediction FROM __THIS__")

    def kept(fit: boosting_trees.Fit, loss: str) -> ShrunkBoosting:
        best = len(fit.trees) if patience is None or not valid_flag else fit.best
        sums = tree_ensemble(fit, bins, best, "prediction" if loss == "squared" else "log_odds")
        model = PipelineModel([sums] if loss == "squared" else [sums, odds])
        return ShrunkBoosting(model, best, len(fit.trees), *fit.errors[best], fit.errors[1:])

    return [kept(fit, loss) for fit, loss in zip(fits, losses, strict=True)]
