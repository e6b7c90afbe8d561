"""Exact quantiles (linear interpolation between order statistics) without a
per-group buffer of all values.

Spark's exact ``percentile`` merges a value -> count map per group in one
task, which is fine for small groups (spells of an item) but not for a group
holding a large share of a big table. Here the values are first counted per
distinct value (partial aggregation collapses repeats), running counts come
from quantile-bucketed windows (no group sorted in a single task), and each
requested order statistic is picked by rank.

For probability q and n values, the quantile is x[f] + (x[c] - x[f]) *
(q (n - 1) - f) with f = floor(q (n - 1)), c = ceil(q (n - 1)), 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.operators.ordering import running_totals_desc


def exact_quantiles(df: DataFrame, by: list[str], col: str, probs: list[float]) -> DataFrame:
    """One row per group and probability: ``by`` columns, ``q`` and ``value``.
    Null values are ignored; groups without values do not appear."""
    grp = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("_"))
    vals = (
        df.filter(F.col(col).isNotNull())
        .select(grp.alias("_grp"), F.col(col).cast("double").alias("_v"))
        .groupBy("_grp", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        # Later steps read this table several times: cut the lineage once.
        .checkpoint()
    )
    n = vals.groupBy("_grp").agg(F.sum("_c").alias("_n"))
    cum = running_totals_desc(vals, "_grp", "_v", ["_c"])
    j = cum.join(n, "_grp", "inner")
    before = F.col("_n") - F.col("cum__c")  # values strictly below this one
    after = before + F.col("_c")
    wanted = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(side).alias("side"),
                (F.floor if side == 0 else F.ceil)((F.col("_n") - 1) * F.lit(float(q))).alias("r"),
            )
            for i, q in enumerate(probs)
            for side in (0, 1)
        ]
    )
    hits = j.select(
        "_grp", "_n", "_v", F.explode(F.filter(wanted, lambda w: (w["r"] >= before) & (w["r"] < after))).alias("w")
    )
    picked = hits.groupBy("_grp", "_n", F.col("w.i").alias("i")).agg(
        F.max(F.when(F.col("w.side") == 0, F.col("_v"))).alias("lo"),
        F.max(F.when(F.col("w.side") == 1, F.col("_v"))).alias("hi"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in probs])
    q = F.element_at(qarr, F.col("i") + 1)
    pos = (F.col("_n") - 1) * q
    value = F.col("lo") + (F.col("hi") - F.col("lo")) * (pos - F.floor(pos))
    return picked.select(*[F.col(f"_grp.{c}").alias(c) for c in by], q.alias("q"), value.alias("value"))


def exact_quantiles_wide(df: DataFrame, by: list[str], col: str, probs: dict[str, float]) -> DataFrame:
    """The same, one column per named probability (one row per group)."""
    names = list(probs)
    long = exact_quantiles(df, by, col, [probs[k] for k in names])
    return long.groupBy(*by).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(probs[k])), F.col("value"))).alias(k) for k in names]
    )


def exact_scalar_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """One quantile of a whole column, as a Python float (a fitted scalar)."""
    row = exact_quantiles(df, [], col, [q]).first()
    return None if row is None else row["value"]
