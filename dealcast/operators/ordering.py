"""Global row positions in a (date, key) order without a single-partition sort.

Rows are grouped into buckets of (date is null, date, first two characters of
the key). Bucket order agrees with the full order, so a bucket's first
position is the running total of the counts of earlier buckets. Counts per
bucket are a small table (days x key prefixes); positions inside a bucket come
from a window partitioned by bucket. A date that holds a third of all rows is
still split into as many buckets as there are key prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def with_positions(df: DataFrame, date_col: str, key_col: str, prefix_len: int = 2) -> DataFrame:
    """Add ``position`` (0-based) in order (date nulls last, key)."""
    b = df.select(
        "*",
        F.col(date_col).isNull().alias("_b0"),
        F.coalesce(F.col(date_col), F.lit("9999-12-31").cast("date")).alias("_b1"),
        F.substring(F.col(key_col), 1, prefix_len).alias("_b2"),
    )
    counts = b.groupBy("_b0", "_b1", "_b2").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_b0", "_b1", "_b2").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b0", "_b1", "_b2", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    j = b.join(offsets, ["_b0", "_b1", "_b2"], "inner")
    within = Window.partitionBy("_b0", "_b1", "_b2").orderBy(key_col)
    pos = (F.col("_off") + F.row_number().over(within) - 1).cast("bigint")
    return j.select(*df.columns, pos.alias("position"))


def holdout_flags(positioned: DataFrame, n: int, k: int = 4) -> DataFrame:
    """``is_test`` for the last floor(n / (k + 1)) positions."""
    t = n // (k + 1)
    return positioned.withColumn("is_test", F.col("position") >= F.lit(n - t))


def fold_roles(positioned: DataFrame, n: int, k: int = 3) -> DataFrame:
    """Expanding-window folds: fold i tests [n-(k-i)t, n-(k-i-1)t) and trains
    on every earlier position, t = floor(n / (k + 1)). One row per fold and
    row used in it, with ``role`` 'train' or 'test'."""
    t = n // (k + 1)
    folds = F.array(
        *[
            F.struct(F.lit(i).alias("fold"), F.lit(n - (k - i) * t).alias("lo"), F.lit(n - (k - i - 1) * t).alias("hi"))
            for i in range(k)
        ]
    )
    pos = F.col("position")
    x = positioned.select("*", F.explode(F.filter(folds, lambda f: pos < f["hi"])).alias("_f"))
    role = F.when(pos >= F.col("_f.lo"), F.lit("test")).otherwise(F.lit("train"))
    return x.select(*positioned.columns, F.col("_f.fold").alias("fold"), role.alias("role"))


def running_totals_desc(df: DataFrame, group: str, order_col: str, sums: list[str], buckets: int = 1024) -> DataFrame:
    """Inclusive running sums of ``sums`` per ``group`` in descending
    ``order_col`` (one row per distinct value and group expected).

    Values are cut into about ``buckets`` ranges at approximate quantiles of
    the whole column (a binary search per row); bucket order agrees with
    value order, so a bucket's starting totals come from a small table of
    bucket sums, and the window inside a bucket is partitioned by (group,
    bucket). No group runs in a single task.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 10 * buckets).alias("q")).first()["q"] or []
    splits = [float("-inf")] + sorted({float(c) for c in cuts} or {0.0}) + [float("inf")]
    nb = len(splits) - 1
    b = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bi").transform(df)
    # _bk counts buckets from the top: 0 holds the largest values.
    b = b.withColumn("_bk", (F.lit(nb - 1) - F.col("_bi")).cast("int")).drop("_bi")
    bsum = b.groupBy(group, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = bsum.select(group, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    j = b.join(offs, [group, "_bk"], "inner")
    within = Window.partitionBy(group, "_bk").orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sums]
    )
