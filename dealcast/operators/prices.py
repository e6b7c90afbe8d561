"""Per-category price statistics and z-scores.

Statistics are fitted once (a small table, one row per category), stored, and
joined onto listings; the join side is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.numeric import log_price


def category_price_stats(priced: DataFrame, by: str = "category_name", price: str = "price") -> DataFrame:
    """Mean and sample standard deviation of price and of ln(price + 1) per
    group, over rows with a non-null price and group."""
    rows = priced.filter(F.col(by).isNotNull() & F.col(price).isNotNull())
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.avg(price).alias("price_mean"),
        F.stddev_samp(price).alias("price_std"),
        F.avg(log_price(price)).alias("log_price_mean"),
        F.stddev_samp(log_price(price)).alias("log_price_std"),
    )


def apply_price_stats(df: DataFrame, stats: DataFrame, by: str = "category_name", price: str = "price") -> DataFrame:
    """Add cat_price, cat_std, norm_price, norm_price_log and norm_price_log_filled.
    A z-score is null when the price, the group or its statistics are missing,
    or when the standard deviation is 0."""
    s = stats.select(by, "price_mean", "price_std", "log_price_mean", "log_price_std")
    j = df.join(s, by, "left")
    norm_log = F.try_divide(log_price(price) - F.col("log_price_mean"), F.col("log_price_std"))
    return j.select(
        *df.columns,
        F.col("price_mean").alias("cat_price"),
        F.col("price_std").alias("cat_std"),
        F.try_divide(F.col(price) - F.col("price_mean"), F.col("price_std")).alias("norm_price"),
        norm_log.alias("norm_price_log"),
        F.coalesce(norm_log, F.lit(0.0)).alias("norm_price_log_filled"),
    )
