"""Profiling and descriptive statistics of the listing tables: the numbers
behind the usual exploratory plots (histograms, box plots, violins, scatter
grids, trend lines), computed as distributed aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealcast.functions.numeric import log_price
from dealcast.operators import periods as per
from dealcast.operators import profile as prof
from dealcast.operators import regression as reg
from dealcast.operators.quantiles import exact_quantiles_wide
from dealcast.operators.relational import first_per_key, ranked_top, scalar_row
from dealcast.plans.common import listing_tables, load, period_tables
from dealcast.plans.listings import normalized_prices


def _train(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "listings_train")["listings_train"]


def key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, distinct items and users and item-key uniqueness per table."""
    frames = {**listing_tables(spark, tables_dir), **period_tables(spark, tables_dir)}
    return prof.key_profile(frames)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every column of the listing and period tables."""
    frames = {**listing_tables(spark, tables_dir), **period_tables(spark, tables_dir)}
    return prof.null_profile(frames)


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per category of the labelled table, most frequent first."""
    counts = _train(spark, tables_dir).groupBy("category_name").agg(F.count(F.lit(1)).alias("listings"))
    # One row per category: the ranking window runs over the small aggregate.
    w = Window.orderBy(F.desc("listings"), F.asc_nulls_last("category_name"))
    return counts.select("category_name", "listings", F.row_number().over(w).alias("rank"))


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: size, missing shares, log-price level and spread, label mean."""
    df = _train(spark, tables_dir)
    lp = log_price("price")
    return df.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price").isNull().cast("double")).alias("price_missing_share"),
        F.avg(F.col("description").isNull().cast("double")).alias("description_missing_share"),
        F.avg(lp).alias("log_price_mean"),
        F.stddev_samp(lp).alias("log_price_std"),
        F.avg("deal_probability").alias("mean_deal_probability"),
        F.avg((F.col("deal_probability") == 0).cast("double")).alias("zero_deal_share"),
    )


def label_quantiles_by_yday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label count, mean, extremes and quartiles per activation day of year."""
    df = _train(spark, tables_dir).select(F.dayofyear("activation_date").alias("yday"), "deal_probability")
    g = df.groupBy("yday").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("deal_probability").alias("mean"),
        F.min("deal_probability").alias("min"),
        F.max("deal_probability").alias("max"),
    )
    qs = exact_quantiles_wide(df, ["yday"], "deal_probability", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    j = g.join(qs, g["yday"].eqNullSafe(qs["yday"]), "left")
    return j.select(g["yday"], "n", "mean", "min", "max", "q25", "median", "q75")


def log_price_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ln(price + 1), empty bins included."""
    vals = _train(spark, tables_dir).filter(F.col("price").isNotNull()).select(log_price("price").alias("x"))
    return prof.histogram(spark, vals, "x", bins)


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of ln(price + 1) per section."""
    vals = _train(spark, tables_dir).filter(F.col("price").isNotNull()).select(
        "parent_category_name", log_price("price").alias("x")
    )
    return prof.box_stats(vals, "parent_category_name", "x")


def price_density_by_category(spark: SparkSession, tables_dir: str, points: int = 64) -> DataFrame:
    """Kernel density of ln(price + 1) per category on a 64-point grid."""
    vals = _train(spark, tables_dir).filter(F.col("price").isNotNull() & F.col("category_name").isNotNull())
    vals = vals.select("category_name", log_price("price").alias("x"))
    return prof.kernel_density_grid(vals, "category_name", "x", points)


def _train_norm_prices(spark, tables_dir) -> DataFrame:
    z = normalized_prices(spark, tables_dir).filter(F.col("split") == "listings_train")
    df = _train(spark, tables_dir).select("item_id", "user_type", "deal_probability")
    return df.join(z.select("item_id", "norm_price_log"), "item_id", "inner").filter(
        F.col("norm_price_log").isNotNull()
    )


def price_label_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of labelled listings on a 20 x 10 grid of normalised log price
    and label, per user type."""
    rows = _train_norm_prices(spark, tables_dir)
    b = rows.agg(F.min("norm_price_log").alias("lo"), F.max("norm_price_log").alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "user_type string, x_bin int, y_bin int, listings bigint")
    lo, hi = b["lo"], b["hi"]
    xb = prof.equal_width_bin(F.col("norm_price_log"), F.lit(lo), F.lit((hi - lo) / 20), 20)
    yb = F.least(F.greatest(F.floor(F.col("deal_probability") * 10).cast("int"), F.lit(0)), F.lit(9))
    return rows.groupBy("user_type", xb.alias("x_bin"), yb.alias("y_bin")).agg(F.count(F.lit(1)).alias("listings"))


def price_label_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line and correlation of the label on normalised log price."""
    rows = _train_norm_prices(spark, tables_dir)
    x, y = "norm_price_log", "deal_probability"
    varies = (F.min(x) < F.max(x)) & (F.count(F.lit(1)) >= 2)
    slope = F.when(varies, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("corr"),
    )


def seq_number_bin_profile(spark: SparkSession, tables_dir: str, q: int = 100) -> DataFrame:
    """Mean label over equal-frequency bins of the listing sequence number."""
    rows = _train(spark, tables_dir).filter(F.col("item_seq_number").isNotNull())
    return prof.quantile_bin_profile(rows, "item_seq_number", "deal_probability", q)


def top_categories(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the most priced labelled listings."""
    counts = (
        _train(spark, tables_dir)
        .filter(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.count("price").alias("priced_listings"))
    )
    top = ranked_top(counts, [F.desc("priced_listings"), F.asc("category_name")], k)
    return top.select(F.col("rank").cast("int"), "category_name", "priced_listings")


def price_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price percentiles per category over all listing tables
    (Greenwald-Khanna sketches, merged across partitions)."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    rows = per.union_tables({k: v.select("category_name", "price") for k, v in listing_tables(spark, tables_dir).items()})
    rows = rows.filter(F.col("category_name").isNotNull() & F.col("price").isNotNull())
    g = rows.groupBy("category_name").agg(
        F.percentile_approx("price", F.array(*[F.lit(q) for q in qs]), accuracy).alias("p")
    )
    qarr = F.array(*[F.lit(q) for q in qs])
    return g.select("category_name", F.posexplode("p").alias("i", "price")).select(
        "category_name", F.element_at(qarr, F.col("i") + 1).alias("q"), "price"
    )


def distinct_users_approx(spark: SparkSession, tables_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Distinct users per region from theta sketches, merged across partitions.

    A sketch keeps up to ``2 ** sketch_bits`` hashed users: smaller regions are counted
    exactly, larger ones with a relative standard error below 1%."""
    rows = per.union_tables({k: v.select("region", "user_id") for k, v in listing_tables(spark, tables_dir).items()})
    sketch = F.theta_sketch_agg("user_id", sketch_bits)
    return rows.groupBy("region").agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("users"))


def _moments_ols(rows: DataFrame, xs: list[str], y: str):
    """Least squares with intercept from centred second moments; the normal
    equations are a k x k system solved on the driver."""
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")] + [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    for i in range(k):
        aggs.append(F.covar_pop(xs[i], y).alias(f"cy{i}"))
        for j in range(i, k):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c{i}{j}"))
    m = scalar_row(rows.agg(*aggs))
    n = m["n"]
    if not n:
        return n, None, [None] * k
    cov = np.array([[m[f"c{min(i, j)}{max(i, j)}"] for j in range(k)] for i in range(k)], dtype=float)
    cy = np.array([m[f"cy{i}"] for i in range(k)], dtype=float)
    if np.linalg.matrix_rank(cov, tol=1e-12 * max(1.0, float(np.abs(cov).max()))) < k:
        return n, None, [None] * k
    b = np.linalg.solve(cov, cy)
    a = m["my"] - float(sum(b[i] * m[f"m{i}"] for i in range(k)))
    return n, a, [float(v) for v in b]


def price_label_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of the label on ln(price + 1) and the sequence number, with R2."""
    rows = _train(spark, tables_dir).filter(F.col("price").isNotNull() & F.col("item_seq_number").isNotNull())
    rows = rows.select(
        log_price("price").alias("x1"), F.col("item_seq_number").cast("double").alias("x2"), "deal_probability"
    )
    n, a, (b1, b2) = _moments_ols(rows, ["x1", "x2"], "deal_probability")
    r2 = None
    if a is not None:
        fit = rows.agg(
            F.sum(F.pow(F.col("deal_probability") - (F.lit(a) + F.lit(b1) * F.col("x1") + F.lit(b2) * F.col("x2")), 2)).alias("sse"),
            (F.var_pop("deal_probability") * F.count(F.lit(1))).alias("sst"),
        ).first()
        r2 = 1.0 - fit["sse"] / fit["sst"] if fit["sst"] else None
    return spark.createDataFrame(
        [(n, a, b1, b2, r2)], "n bigint, intercept double, b_log_price double, b_seq double, r2 double"
    )


def price_label_lasso(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """L1-penalised regression of the label on unscaled ln(price + 1): the
    one-feature closed form, soft-thresholding the covariance by ``alpha``."""
    rows = _train(spark, tables_dir).filter(F.col("price").isNotNull())
    x, y = log_price("price"), F.col("deal_probability")
    c, v = F.covar_pop(x, y), F.var_pop(x)
    b = F.when(v > 0, F.signum(c) * F.greatest(F.abs(c) - F.lit(alpha), F.lit(0.0)) / v)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(float(alpha)).alias("alpha"),
        (F.avg(y) - b * F.avg(x)).alias("intercept"),
        b.alias("coefficient"),
    )


def category_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of the label on ln(price + 1) for every category at once."""
    rows = _train(spark, tables_dir).filter(F.col("price").isNotNull() & F.col("category_name").isNotNull())
    rows = rows.select("category_name", log_price("price").alias("x"), F.col("deal_probability").alias("y"))
    g = rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return g.select(
        "category_name",
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


REGRESSORS = ["price", "item_seq_number", "region_code"]


def _regression_rows(listings: DataFrame, max_price: float) -> DataFrame:
    """Listings below a price, with the predictors as numbers. A region's code is its place among these rows' regions, sorted by code point."""
    rows = listings.filter((F.col("price") < max_price) & F.col("item_seq_number").isNotNull() & F.col("region").isNotNull())
    regions = rows.select("region").distinct().withColumn("region_code", (F.row_number().over(Window.orderBy("region")) - 1).cast("double"))
    return rows.join(regions, "region").select("category_name", "deal_probability", "price", F.col("item_seq_number").cast("double").alias("item_seq_number"), "region_code")


def category_price_regression_top(spark: SparkSession, tables_dir: str, max_price: float = 100000) -> DataFrame:
    """The label by price, sequence number and region within each category, the categories with the most priced listings first.

    ``r2_pooled`` says how well one fit over all categories does on the category's rows. Coefficients are null where the
    category's rows don't determine them."""
    train = _train(spark, tables_dir).filter(F.col("category_name").isNotNull())
    fits = reg.grouped_fits(_regression_rows(train, max_price), "category_name", REGRESSORS, "deal_probability")
    priced = train.groupBy("category_name").agg(F.count("price").alias("priced")).filter(F.col("priced") > 0)
    rank = F.row_number().over(Window.orderBy(F.desc("priced"), "category_name"))
    names = ["intercept", "b_price", "b_seq", "b_region"]
    return priced.select("category_name", rank.alias("rank")).join(fits, "category_name", "left").select(
        "rank", "category_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *[F.col("fit")[i].alias(c) for i, c in enumerate(names)], "r2", "r2_pooled")


def label_lasso_path(spark: SparkSession, tables_dir: str, alphas: tuple[float, ...] = (0, 0.1, 1, 10, 100), max_price: float = 100000) -> DataFrame:
    """Which of price, sequence number and region keep an effect on the label as an L1 penalty grows; penalty 0 is plain least squares.

    The rows are read once, for their moments; each penalty is then a small problem of three unknowns."""
    rows = _regression_rows(_train(spark, tables_dir), max_price)
    n, means, cov = reg.unpack(rows.agg(reg.moments(REGRESSORS, "deal_probability")).first()[0], len(REGRESSORS))
    out = []
    for alpha in alphas:
        fit = reg.lasso(means, cov, alpha) if n else None
        out.append((float(alpha), int(n), *([None] * 4 if fit is None else map(float, fit)), reg.r_squared(fit, means, cov)))
    return spark.createDataFrame(out, "alpha double, n bigint, intercept double, b_price double, b_seq double, b_region double, r2 double")


def first_listing_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled user's earliest listing by (activation_date, item_id),
    null dates last, with the user's listing count."""
    df = _train(spark, tables_dir)
    order = [F.col("activation_date").isNull(), F.col("activation_date"), F.col("item_id")]
    best = first_per_key(df, "user_id", order, ["item_id", "activation_date", "category_name", "price"])
    return best.select("user_id", "item_id", "activation_date", "category_name", "price",
                       F.col("_rows").alias("listings"))


def latest_listings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n most recently placed active listings, newest first, repeats once."""
    df = load(spark, tables_dir, "active_train")["active_train"].filter(F.col("activation_date").isNotNull())
    keys = [F.desc("activation_date"), F.asc("item_id"), F.asc("user_id"), F.asc("title")]
    rest = [F.asc_nulls_first(c) for c in df.columns if c not in ("activation_date", "item_id", "user_id", "title")]
    out = ranked_top(df.distinct(), keys + rest, n)
    return out.select(F.col("rank").cast("int"), "item_id", "user_id", "activation_date", "title")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _key_profile_part(t: str, has_user: bool) -> str:
    users = "CAST(count(DISTINCT user_id) AS BIGINT)" if has_user else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT item_id) AS BIGINT) AS distinct_item_ids, {users} AS distinct_user_ids, "
        f"count(item_id) = count(DISTINCT item_id) AS item_id_unique FROM {t}"
    )


KEY_PROFILE_SQL = " UNION ALL ".join(
    [_key_profile_part(t, True) for t in ("listings_train", "active_train", "listings_test", "active_test")]
    + [_key_profile_part(t, False) for t in ("periods_train", "periods_test")]
)

_LISTING_COLS = [
    "item_id", "user_id", "region", "city", "parent_category_name", "category_name", "param_1", "param_2",
    "param_3", "title", "description", "price", "item_seq_number", "activation_date", "user_type",
]
_TABLE_COLS = {
    "listings_train": _LISTING_COLS + ["image", "image_top_1", "deal_probability"],
    "active_train": _LISTING_COLS,
    "listings_test": _LISTING_COLS + ["image", "image_top_1"],
    "active_test": _LISTING_COLS,
    "periods_train": ["item_id", "activation_date", "date_from", "date_to"],
    "periods_test": ["item_id", "activation_date", "date_from", "date_to"],
}
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM {t}"
    for t, cols in _TABLE_COLS.items()
    for c in cols
)

CATEGORY_VALUE_COUNTS_SQL = """
SELECT category_name, CAST(count(*) AS BIGINT) AS listings,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category_name NULLS LAST) AS INTEGER) AS rank
FROM listings_train GROUP BY category_name
"""

CATEGORY_REPORT_SQL = """
SELECT category_name, CAST(count(*) AS BIGINT) AS listings,
       avg(CASE WHEN price IS NULL THEN 1.0 ELSE 0.0 END) AS price_missing_share,
       avg(CASE WHEN description IS NULL THEN 1.0 ELSE 0.0 END) AS description_missing_share,
       avg(ln(price + 1)) AS log_price_mean, stddev_samp(ln(price + 1)) AS log_price_std,
       avg(deal_probability) AS mean_deal_probability,
       avg(CASE WHEN deal_probability = 0 THEN 1.0 ELSE 0.0 END) AS zero_deal_share
FROM listings_train GROUP BY category_name
"""

LABEL_QUANTILES_BY_YDAY_SQL = """
SELECT CAST(dayofyear(activation_date) AS INTEGER) AS yday, CAST(count(*) AS BIGINT) AS n,
       avg(deal_probability) AS mean, min(deal_probability) AS min, max(deal_probability) AS max,
       quantile_cont(deal_probability, 0.25) AS q25, quantile_cont(deal_probability, 0.5) AS median,
       quantile_cont(deal_probability, 0.75) AS q75
FROM listings_train GROUP BY 1
"""

LOG_PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT ln(price + 1) AS x FROM listings_train WHERE price IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
c AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(greatest(CAST(floor((x - lo) / w) AS INTEGER), 0), 49) END AS bin,
             count(*) AS n FROM v, b GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS listings
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin
"""

PRICE_BOX_STATS_SQL = """
WITH v AS (SELECT parent_category_name AS g, ln(price + 1) AS x FROM listings_train WHERE price IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
w AS (SELECT q.g, n, q1, median, q3,
             min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM v JOIN q ON v.g IS NOT DISTINCT FROM q.g GROUP BY q.g, n, q1, median, q3)
SELECT w.g AS parent_category_name, CAST(n AS BIGINT) AS n, q1, median, q3, whisker_low, whisker_high,
       CAST(count(*) FILTER (WHERE x < whisker_low OR x > whisker_high) AS BIGINT) AS outliers
FROM v JOIN w ON v.g IS NOT DISTINCT FROM w.g
GROUP BY w.g, n, q1, median, q3, whisker_low, whisker_high
"""

PRICE_DENSITY_BY_CATEGORY_SQL = """
WITH v AS (SELECT category_name AS c, ln(price + 1) AS x FROM listings_train
           WHERE price IS NOT NULL AND category_name IS NOT NULL),
s AS (SELECT c, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v GROUP BY c
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT s.*, CAST(r.range AS INTEGER) AS j, lo + r.range * (hi - lo) / 63 AS t,
             sd * pow(n, -0.2) AS h FROM s CROSS JOIN range(64) r)
SELECT g.c AS category_name, j, t,
       sum(exp(-pow((t - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.c = v.c GROUP BY g.c, j, t, n, h
"""

_TRAIN_NORM_CTE = """
pop AS (SELECT item_id, category_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY p, category_name NULLS FIRST, price NULLS FIRST) AS rn
  FROM (SELECT 0 AS p, item_id, category_name, price FROM listings_train
        UNION ALL SELECT 1, item_id, category_name, price FROM active_train)) WHERE rn = 1),
st AS (SELECT category_name, avg(ln(price + 1)) AS m, stddev_samp(ln(price + 1)) AS s
       FROM pop WHERE price IS NOT NULL AND category_name IS NOT NULL GROUP BY category_name),
r AS (SELECT l.user_type, l.deal_probability,
             CASE WHEN st.s = 0 THEN NULL ELSE (ln(l.price + 1) - st.m) / st.s END AS z
      FROM listings_train l LEFT JOIN st ON l.category_name = st.category_name),
rows AS (SELECT * FROM r WHERE z IS NOT NULL)
"""

PRICE_LABEL_GRID_SQL = f"""
WITH {_TRAIN_NORM_CTE},
b AS (SELECT min(z) AS lo, (max(z) - min(z)) / 20 AS w FROM rows)
SELECT user_type,
       CASE WHEN w = 0 THEN 0 ELSE least(greatest(CAST(floor((z - lo) / w) AS INTEGER), 0), 19) END AS x_bin,
       least(greatest(CAST(floor(deal_probability * 10) AS INTEGER), 0), 9) AS y_bin,
       CAST(count(*) AS BIGINT) AS listings
FROM rows, b GROUP BY ALL
"""

PRICE_LABEL_TREND_SQL = f"""
WITH {_TRAIN_NORM_CTE}
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(z) > 0 THEN covar_pop(z, deal_probability) / var_pop(z) END AS slope,
       CASE WHEN var_pop(z) > 0 THEN avg(deal_probability) - covar_pop(z, deal_probability) / var_pop(z) * avg(z) END
         AS intercept,
       CASE WHEN var_pop(z) > 0 AND count(*) >= 2 THEN corr(z, deal_probability) END AS corr
FROM rows
"""

SEQ_NUMBER_BIN_PROFILE_SQL = """
WITH v AS (SELECT CAST(item_seq_number AS DOUBLE) AS v, deal_probability AS y FROM listings_train
           WHERE item_seq_number IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(v, [0.00,0.01,0.02,0.03,0.04,0.05,0.06,0.07,0.08,0.09,
  0.10,0.11,0.12,0.13,0.14,0.15,0.16,0.17,0.18,0.19,0.20,0.21,0.22,0.23,0.24,0.25,0.26,0.27,0.28,0.29,
  0.30,0.31,0.32,0.33,0.34,0.35,0.36,0.37,0.38,0.39,0.40,0.41,0.42,0.43,0.44,0.45,0.46,0.47,0.48,0.49,
  0.50,0.51,0.52,0.53,0.54,0.55,0.56,0.57,0.58,0.59,0.60,0.61,0.62,0.63,0.64,0.65,0.66,0.67,0.68,0.69,
  0.70,0.71,0.72,0.73,0.74,0.75,0.76,0.77,0.78,0.79,0.80,0.81,0.82,0.83,0.84,0.85,0.86,0.87,0.88,0.89,
  0.90,0.91,0.92,0.93,0.94,0.95,0.96,0.97,0.98,0.99,1.00]))) AS edges FROM v),
b AS (SELECT v.*, edges,
             least(greatest(len(list_filter(edges, lambda x: x < v)) - 1, 0), greatest(len(edges) - 2, 0)) AS bin
      FROM v, e)
SELECT CAST(bin AS INTEGER) AS bin, any_value(edges[bin + 1]) AS lower,
       any_value(edges[least(bin + 2, len(edges))]) AS upper,
       CAST(count(*) AS BIGINT) AS n, avg(v) AS mean_seq, avg(y) AS mean_deal_probability
FROM b GROUP BY bin
"""

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(price) DESC, category_name) AS INTEGER) AS rank,
       category_name, CAST(count(price) AS BIGINT) AS priced_listings
FROM listings_train WHERE category_name IS NOT NULL GROUP BY category_name
ORDER BY count(price) DESC, category_name LIMIT 10
"""

PRICE_LABEL_OLS_SQL = """
WITH r AS (SELECT ln(price + 1) AS x1, CAST(item_seq_number AS DOUBLE) AS x2, deal_probability AS y
           FROM listings_train WHERE price IS NOT NULL AND item_seq_number IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS c11, var_pop(x2) AS c22,
             covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y FROM r),
b AS (SELECT *, c11 * c22 - c12 * c12 AS det FROM m),
c AS (SELECT n, CASE WHEN abs(det) > 1e-12 * greatest(1, c11 * c22) THEN (c22 * c1y - c12 * c2y) / det END AS b1,
             CASE WHEN abs(det) > 1e-12 * greatest(1, c11 * c22) THEN (c11 * c2y - c12 * c1y) / det END AS b2,
             m1, m2, my FROM b)
SELECT CAST(c.n AS BIGINT) AS n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS b_log_price, b2 AS b_seq,
       1 - (SELECT sum(pow(y - (my - b1 * m1 - b2 * m2) - b1 * x1 - b2 * x2, 2)) FROM r)
         / (SELECT var_pop(y) * count(*) FROM r) AS r2
FROM c
"""

PRICE_LABEL_LASSO_SQL = """
WITH r AS (SELECT ln(price + 1) AS x, deal_probability AS y FROM listings_train WHERE price IS NOT NULL),
m AS (SELECT count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS v, avg(x) AS mx, avg(y) AS my FROM r),
b AS (SELECT *, CASE WHEN v > 0 THEN sign(c) * greatest(abs(c) - 1.0, 0) / v END AS b FROM m)
SELECT CAST(n AS BIGINT) AS n, 1.0 AS alpha, my - b * mx AS intercept, b AS coefficient FROM b
"""

CATEGORY_PRICE_REGRESSION_SQL = """
WITH r AS (SELECT category_name, ln(price + 1) AS x, deal_probability AS y FROM listings_train
           WHERE price IS NOT NULL AND category_name IS NOT NULL),
g AS (SELECT category_name, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM r GROUP BY category_name)
SELECT category_name, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
"""

FIRST_LISTING_PER_USER_SQL = """
SELECT user_id, item_id, activation_date, category_name, price, CAST(listings AS BIGINT) AS listings FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY activation_date NULLS LAST, item_id) AS rn,
         count(*) OVER (PARTITION BY user_id) AS listings FROM listings_train) WHERE rn = 1
"""

LATEST_LISTINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM active_train WHERE activation_date IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY activation_date DESC, item_id, user_id, title) AS INTEGER) AS rank,
       item_id, user_id, activation_date, title
FROM d ORDER BY activation_date DESC, item_id, user_id, title LIMIT 100
"""
