"""Regression and classification scores of predictions against labels, per
model, as aggregates (no collection of predictions to the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.numeric import safe_ratio
from dealcast.operators.ordering import running_totals_desc
from dealcast.operators.quantiles import exact_quantiles_wide


def regression_metrics(pairs: DataFrame, by: str = "model", score: str = "score", label: str = "y") -> DataFrame:
    """n, MSE, RMSE, R2 (null for a constant label), MAE and median absolute error."""
    err = F.col(label) - F.col(score)
    g = pairs.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(err)).alias("mae"),
    )
    med = exact_quantiles_wide(pairs.select(by, F.abs(err).alias("_ae")), [by], "_ae", {"median_ae": 0.5})
    g = g.join(med, by, "left")
    return g.select(
        by,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        "mae",
        "median_ae",
    )


def classification_metrics(
    pairs: DataFrame, threshold: float = 0.5, by: str = "model", score: str = "score", label: str = "y"
) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, F1, ROC AUC (ties half)
    and average precision, with the label and score cut at ``threshold``.

    One aggregate to positives and negatives per (model, distinct score)
    feeds both the confusion counts and the ranking metrics."""
    pos = F.col(label) >= F.lit(threshold)
    per_score = pairs.groupBy(by, score).agg(
        F.count_if(pos).alias("p"), F.count_if(~pos).alias("q"), F.count(F.lit(1)).alias("a")
    ).checkpoint()
    pred = F.col(score) >= F.lit(threshold)
    conf = per_score.groupBy(by).agg(
        F.sum(F.when(pred, F.col("p")).otherwise(0)).alias("tp"),
        F.sum(F.when(pred, F.col("q")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, F.col("q")).otherwise(0)).alias("tn"),
        F.sum(F.when(~pred, F.col("p")).otherwise(0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    base = conf.select(
        by,
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ((recall + specificity) / 2).alias("balanced_accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    )
    cum = running_totals_desc(per_score, by, score, ["p", "a"])
    totals = cum.groupBy(by).agg(
        F.sum("p").alias("P"),
        F.sum("q").alias("N"),
        F.sum(F.col("q") * (F.col("cum_p") - F.col("p")) + 0.5 * F.col("p") * F.col("q")).alias("auc_num"),
        F.sum(F.col("p") * F.col("cum_p") / F.col("cum_a")).alias("ap_num"),
    )
    rank = totals.select(
        by,
        safe_ratio(F.col("auc_num"), F.col("P") * F.col("N")).alias("roc_auc"),
        safe_ratio(F.col("ap_num"), F.col("P")).alias("average_precision"),
    )
    return base.join(rank, by, "left")


def class_scores(pairs: DataFrame, threshold: float = 0.5, by: str = "model", score: str = "score", label: str = "y") -> DataFrame:
    """Precision, recall and F1 of the positive class and over both classes, and the adjusted Rand index.

    ``_macro`` is the plain mean over the classes, ``_weighted`` weighs them by their actual sizes, ``_micro`` counts both classes'
    hits and misses together. A ratio with a zero denominator is null, but 0 within a mean. The Rand index compares actual
    and predicted classes as two groupings of the rows, from their contingency table; equal groupings give 1."""
    actual, predicted = F.col(label) >= F.lit(threshold), F.col(score) >= F.lit(threshold)
    cells = {"tp": actual & predicted, "fp": ~actual & predicted, "fn": actual & ~predicted, "tn": ~actual & ~predicted}
    table = pairs.groupBy(by).agg(*[F.count_if(c).cast("double").alias(n) for n, c in cells.items()])
    tp, fp, fn, tn = (F.col(c) for c in cells)
    n = tp + fp + fn + tn

    def forms(name: str, ratio) -> list:
        deal, other = ratio(tp, fp, fn), ratio(tn, fn, fp)
        zero = F.lit(0.0)
        weighted = (F.coalesce(deal, zero) * (tp + fn) + F.coalesce(other, zero) * (tn + fp)) / n
        return [deal.alias(name), ((F.coalesce(deal, zero) + F.coalesce(other, zero)) / 2).alias(f"{name}_macro"),
                weighted.alias(f"{name}_weighted"), ratio(tp + tn, fp + fn, fp + fn).alias(f"{name}_micro")]

    def pairs_in(*groups):
        return sum((g * (g - 1) / 2 for g in groups), F.lit(0.0))

    together, rows, columns = pairs_in(tp, fp, fn, tn), pairs_in(tp + fn, fp + tn), pairs_in(tp + fp, fn + tn)
    same = ((fp == 0) & (fn == 0)) | ((tp == 0) & (tn == 0))
    chance = safe_ratio(rows * columns, pairs_in(n))
    rand = F.when(same, 1.0).when((rows + columns) / 2 == chance, 1.0).otherwise(safe_ratio(together - chance, (rows + columns) / 2 - chance))
    return table.select(
        by, *forms("precision", lambda hit, wrong, missed: safe_ratio(hit, hit + wrong)), *forms("recall", lambda hit, wrong, missed: safe_ratio(hit, hit + missed)),
        *forms("f1", lambda hit, wrong, missed: safe_ratio(2 * hit, 2 * hit + wrong + missed)), rand.alias("adjusted_rand_score"))
