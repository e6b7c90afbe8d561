"""Profiles and distribution summaries: counts, nulls, histograms, box-plot
numbers, kernel densities on a grid and quantile bins.

Each summary is an aggregate with partial aggregation; where a second pass is
needed (whiskers, densities), the fitted per-group numbers are a small table
joined back with a size check.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.operators.quantiles import exact_quantiles, exact_quantiles_wide


def key_profile(frames: dict[str, DataFrame], item: str = "item_id", user: str = "user_id") -> DataFrame:
    """Rows, distinct items, distinct non-null users (null without a user
    column) and whether the item key is unique, per table."""
    out = []
    for name, df in frames.items():
        has_user = user in df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(item).alias("n_items"),
            F.count_distinct(item).alias("distinct_item_ids"),
            (F.count_distinct(user) if has_user else F.lit(None).cast("bigint")).alias("distinct_user_ids"),
        )
        out.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_item_ids",
                F.col("distinct_user_ids").cast("bigint").alias("distinct_user_ids"),
                (F.col("n_items") == F.col("distinct_item_ids")).alias("item_id_unique"),
            )
        )
    return reduce(DataFrame.unionByName, out)


def null_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """Null count and share of every column, one aggregate pass per table."""
    out = []
    for name, df in frames.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
        long = agg.select(
            F.lit(name).alias("table_name"), "_rows", F.expr(f"stack({len(cols)}, {stack}) as (column_name, nulls)")
        )
        out.append(
            long.select(
                "table_name",
                "column_name",
                "nulls",
                F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
            )
        )
    return reduce(DataFrame.unionByName, out)


def equal_width_bin(x, lo, width, bins: int):
    """0-based bin of ``x`` on ``bins`` equal-width bins from ``lo``; the top
    value falls in the last bin; width 0 puts every value in bin 0."""
    raw = F.floor((x - lo) / width).cast("int")
    return F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))


def histogram(spark: SparkSession, values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over min..max of ``col``; every bin reported."""
    b = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("listings"))
    w = (hi - lo) / bins
    counts = values.groupBy(equal_width_bin(F.col(col), F.lit(lo), F.lit(w), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
    )


def box_stats(values: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last values within
    1.5 IQR of the quartiles, and the outlier count, per group."""
    counts = values.groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    qs = exact_quantiles_wide(values, [by], col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = counts.join(qs, counts[by].eqNullSafe(qs[by]), "inner").select(counts[by], "n", "q1", "median", "q3")
    fences = q.select(
        by, "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo_f"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi_f"),
    )
    j = values.join(fences, by, "inner")
    x = F.col(col)
    w = j.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("lo_f"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("hi_f"), x)).alias("whisker_high"),
    )
    # Outliers are counted against the whiskers, which need the first pass.
    j2 = values.join(w, by, "inner")
    o = j2.groupBy(by).agg(
        F.count_if((x < F.col("whisker_low")) | (x > F.col("whisker_high"))).cast("bigint").alias("outliers")
    )
    return w.join(o, by, "inner").select(
        by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def kernel_density_grid(values: DataFrame, by: str, col: str, points: int = 64) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points
    from the group's min to max, with Scott's bandwidth s * n^(-1/5).
    Groups with fewer than two values or zero spread are left out.

    Equal values are counted first, so each distinct value meets its group's grid once; the per-point
    sums are partially aggregated before the shuffle, which carries groups x points rows."""
    st = values.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("s"), F.min(col).alias("lo"), F.max(col).alias("hi")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    j = values.groupBy(by, col).agg(F.count(F.lit(1)).alias("times")).join(st, by, "inner")
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    pts = j.select(by, "n", "h", "lo", "hi", F.col(col).alias("x"), "times", F.explode(grid).alias("j"))
    t = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    pts = pts.withColumn("t", t).withColumn("k", F.exp(-F.pow((F.col("t") - F.col("x")) / F.col("h"), 2) / 2))
    agg = pts.groupBy(by, "j", "t", "n", "h").agg(F.sum(F.col("k") * F.col("times")).alias("ks"))
    return agg.select(
        by,
        F.col("j").cast("int").alias("j"),
        "t",
        (F.col("ks") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def quantile_edges(values: DataFrame, col: str, q: int) -> list[float]:
    """Distinct k/q quantile edges (linear interpolation), k = 0..q."""
    rows = exact_quantiles(values, [], col, [k / q for k in range(q + 1)]).collect()
    edges = [r["value"] for r in sorted(rows, key=lambda r: r["q"])]
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(float(e))
    return out


def quantile_bin_profile(values: DataFrame, col: str, target: str, q: int) -> DataFrame:
    """Means of ``col`` and ``target`` over equal-frequency, right-closed bins
    whose distinct edges are the k/q quantiles of ``col``."""
    edges = quantile_edges(values, col, q)
    if not edges:
        return values.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, n bigint, mean_seq double, mean_deal_probability double"
        )
    arr = F.array(*[F.lit(e) for e in edges])
    nb = max(len(edges) - 1, 1)
    v = F.col(col).cast("double")
    below = F.size(F.filter(arr, lambda e: e < v))
    b = F.least(F.greatest(below - 1, F.lit(0)), F.lit(nb - 1))
    agg = values.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_seq"), F.avg(target).alias("mean_deal_probability")
    )
    upper_idx = F.least(F.col("bin") + 1, F.lit(len(edges) - 1))
    return agg.select(
        F.col("bin").cast("int").alias("bin"),
        F.element_at(arr, F.col("bin") + 1).alias("lower"),
        F.element_at(arr, upper_idx + 1).alias("upper"),
        "n",
        "mean_seq",
        "mean_deal_probability",
    )
