"""Jobs over the listing tables: ingest, cleaning, price statistics, keyed
samples, CSV round trips and simple selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.numeric import log_price
from dealcast.operators import periods as per
from dealcast.operators import prices
from dealcast.operators.quantiles import exact_scalar_quantile
from dealcast.operators.relational import scalar_row
from dealcast.operators.sampling import key_sample_flag, sql_key_uniform
from dealcast.plans.common import listing_tables, load
from dealcast.sources import csv_io, store
from dealcast.sources.tables import ALL_LISTING_COLUMNS, SCHEMAS


def all_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four listing tables, checked against their schemas, as one table
    tagged by ``split`` and stored partitioned by it."""
    frames = listing_tables(spark, tables_dir)
    tagged = per.union_tables(frames, tag="split").select(*ALL_LISTING_COLUMNS, "split")
    return store.write_and_reload(spark, tagged, "all_listings", partition_by=["split"]).select(
        *ALL_LISTING_COLUMNS, "split"
    )


CLEAN_COLUMNS = [
    "item_id", "user_id", "region", "city", "parent_category_name", "category_name",
    "param_1", "param_2", "param_3", "title", "description", "price", "activation_date",
    "user_type", "item_seq_number", "price_norm", "source",
]


def compute_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = listing_tables(spark, tables_dir)
    base_cols = [f.name for f in SCHEMAS["active_train"].fields if f.name != "item_id"]
    tagged = per.union_tables(
        {k: v.select("item_id", *base_cols).withColumn("_p", F.lit(i)) for i, (k, v) in enumerate(frames.items())},
        tag="source",
    )
    # One row per item: its row from the first table holding it.
    pick = tagged.groupBy("item_id").agg(F.min(F.struct("_p", "source", *base_cols)).alias("r"))
    rows = pick.select("item_id", *[F.col(f"r.{c}").alias(c) for c in ["source"] + base_cols])
    rows = rows.filter(F.col("category_name").isNotNull()).fillna({"title": "na", "description": "na"})
    # The category statistics, the mode, the median and the output all read
    # these rows: write the de-duplicated table once instead of sorting every
    # listing row again for each of them.
    rows = rows.checkpoint()
    stats = rows.filter(F.col("price").isNotNull()).groupBy("category_name").agg(
        F.avg(log_price("price")).alias("m"), F.stddev_samp(log_price("price")).alias("s")
    )
    rows = rows.join(stats, "category_name", "left").withColumn(
        "price_norm", F.coalesce(F.try_divide(log_price("price") - F.col("m"), F.col("s")), F.lit(0.0))
    )
    fill = scalar_row(rows.agg(F.mode("user_type", True).alias("ut")))
    fill["seq"] = exact_scalar_quantile(rows, "item_seq_number", 0.5)
    rows = rows.select(
        *[c for c in rows.columns if c not in ("item_seq_number", "user_type", "m", "s")],
        F.coalesce(F.col("item_seq_number").cast("double"), F.lit(fill.get("seq"))).alias("item_seq_number"),
        F.coalesce(F.col("user_type"), F.lit(fill.get("ut"))).alias("user_type"),
    )
    return rows.filter(F.col("activation_date").isNotNull()).select(*CLEAN_COLUMNS)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, null-free listing sample, one row per item, written as
    ``clean_listings``."""
    return store.write_and_reload(spark, compute_clean_listings(spark, tables_dir), "clean_listings")


def price_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of listings_train or active_train; the labelled table wins."""
    t = load(spark, tables_dir, "listings_train", "active_train")
    tagged = per.union_tables(
        {
            k: v.select("item_id", F.struct(F.lit(i).alias("p"), "category_name", "price").alias("r"))
            for i, (k, v) in enumerate(t.items())
        }
    )
    best = tagged.groupBy("item_id").agg(F.min("r").alias("r"))
    return best.select("item_id", "r.category_name", "r.price")


def compute_category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.category_price_stats(price_population(spark, tables_dir))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category price mean and standard deviation, raw and log, fitted on
    labelled plus active training listings and stored for reuse."""
    return store.write_and_reload(spark, compute_category_price_stats(spark, tables_dir), "category_price_stats")


def normalized_prices(spark: SparkSession, tables_dir: str, stats: DataFrame | None = None) -> DataFrame:
    """Labelled and test listings with their category price z-scores."""
    stats = stats if stats is not None else compute_category_price_stats(spark, tables_dir)
    t = load(spark, tables_dir, "listings_train", "listings_test")
    rows = per.union_tables({k: v.select("item_id", "category_name", "price") for k, v in t.items()}, tag="split")
    return prices.apply_price_stats(rows, stats)


def listing_price_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and log price z-scores of labelled and test listings against their
    category, written as ``listing_price_normalization``; the statistics are
    fitted once and stored as ``category_price_stats``."""
    stats = category_price_stats(spark, tables_dir)
    out = normalized_prices(spark, tables_dir, stats).select(
        "item_id", "split", "cat_price", "cat_std", "norm_price", "norm_price_log", "norm_price_log_filled"
    )
    return store.write_and_reload(spark, out, "listing_price_normalization")


def listing_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write listings_train as header CSV and read it back with its schema."""
    df = load(spark, tables_dir, "listings_train")["listings_train"]
    path = store.output_path(spark, "listing_csv_roundtrip")
    csv_io.write_csv(df, path)
    return csv_io.read_csv(spark, path, SCHEMAS["listings_train"])


def sample_by_key(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Items kept by a seeded key hash, with their row counts in periods_train
    and active_train; the same items are kept in both tables."""
    t = load(spark, tables_dir, "periods_train", "active_train")
    rows = per.union_tables({k: v.select("item_id") for k, v in t.items()}, tag="t")
    kept = rows.filter(key_sample_flag("item_id", fraction, seed))
    return kept.groupBy("item_id").agg(
        F.count_if(F.col("t") == "periods_train").cast("bigint").alias("period_rows"),
        F.count_if(F.col("t") == "active_train").cast("bigint").alias("listing_rows"),
    )


def listings_under_price(spark: SparkSession, tables_dir: str, n: float = 100000) -> DataFrame:
    """Labelled listings priced below ``n``, as a SQL query over a temporary
    view; the filter and the projection reach the Parquet scan."""
    df = load(spark, tables_dir, "listings_train")["listings_train"]
    view = f"listings_train_{abs(hash(tables_dir)) % 10**8}"
    df.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT item_id, category_name, price, deal_probability FROM {view} WHERE price < :n",
        args={"n": float(n)},
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

ALL_LISTINGS_SQL = """
SELECT *, 'listings_train' AS split FROM listings_train
UNION ALL BY NAME SELECT *, 'active_train' AS split FROM active_train
UNION ALL BY NAME SELECT *, 'listings_test' AS split FROM listings_test
UNION ALL BY NAME SELECT *, 'active_test' AS split FROM active_test
"""
# Column order of ALL_LISTINGS_SQL is fixed by the wrapper below.
ALL_LISTINGS_SQL = (
    "SELECT item_id, user_id, region, city, parent_category_name, category_name, param_1, param_2, param_3, "
    "title, description, price, item_seq_number, activation_date, user_type, image, image_top_1, "
    f"deal_probability, split FROM ({ALL_LISTINGS_SQL})"
)

CLEAN_LISTINGS_SQL = """
WITH u AS (
  SELECT 0 AS p, 'listings_train' AS source, item_id, user_id, region, city, parent_category_name, category_name,
         param_1, param_2, param_3, title, description, price, item_seq_number, activation_date, user_type FROM listings_train
  UNION ALL SELECT 1, 'active_train', item_id, user_id, region, city, parent_category_name, category_name,
         param_1, param_2, param_3, title, description, price, item_seq_number, activation_date, user_type FROM active_train
  UNION ALL SELECT 2, 'listings_test', item_id, user_id, region, city, parent_category_name, category_name,
         param_1, param_2, param_3, title, description, price, item_seq_number, activation_date, user_type FROM listings_test
  UNION ALL SELECT 3, 'active_test', item_id, user_id, region, city, parent_category_name, category_name,
         param_1, param_2, param_3, title, description, price, item_seq_number, activation_date, user_type FROM active_test),
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY p, user_id NULLS FIRST, region NULLS FIRST, city NULLS FIRST, parent_category_name NULLS FIRST, category_name NULLS FIRST, param_1 NULLS FIRST, param_2 NULLS FIRST, param_3 NULLS FIRST, title NULLS FIRST, description NULLS FIRST, price NULLS FIRST, item_seq_number NULLS FIRST, activation_date NULLS FIRST, user_type NULLS FIRST) AS rn FROM u) WHERE rn = 1),
r AS (SELECT * REPLACE (coalesce(title, 'na') AS title, coalesce(description, 'na') AS description)
      FROM one WHERE category_name IS NOT NULL),
st AS (SELECT category_name, avg(ln(price + 1)) AS m, stddev_samp(ln(price + 1)) AS s
       FROM r WHERE price IS NOT NULL GROUP BY category_name),
fill AS (SELECT quantile_cont(item_seq_number, 0.5) AS seq,
         (SELECT user_type FROM r WHERE user_type IS NOT NULL GROUP BY user_type
          ORDER BY count(*) DESC, user_type LIMIT 1) AS ut FROM r)
SELECT item_id, user_id, region, city, parent_category_name, r.category_name, param_1, param_2, param_3, title,
       description, price, activation_date, coalesce(user_type, fill.ut) AS user_type,
       coalesce(CAST(item_seq_number AS DOUBLE), fill.seq) AS item_seq_number,
       coalesce(CASE WHEN s IS NULL OR s = 0 THEN NULL ELSE (ln(price + 1) - m) / s END, 0.0) AS price_norm, source
FROM r LEFT JOIN st ON r.category_name = st.category_name, fill
WHERE activation_date IS NOT NULL
"""

_PRICE_POPULATION_CTE = """
pop AS (SELECT item_id, category_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY p, category_name NULLS FIRST, price NULLS FIRST) AS rn
  FROM (SELECT 0 AS p, item_id, category_name, price FROM listings_train
        UNION ALL SELECT 1, item_id, category_name, price FROM active_train)) WHERE rn = 1),
stats AS (SELECT category_name, CAST(count(*) AS BIGINT) AS n_priced, avg(price) AS price_mean,
                 stddev_samp(price) AS price_std, avg(ln(price + 1)) AS log_price_mean,
                 stddev_samp(ln(price + 1)) AS log_price_std
          FROM pop WHERE price IS NOT NULL AND category_name IS NOT NULL GROUP BY category_name)
"""

CATEGORY_PRICE_STATS_SQL = f"WITH {_PRICE_POPULATION_CTE} SELECT * FROM stats"

LISTING_PRICE_NORMALIZATION_SQL = f"""
WITH {_PRICE_POPULATION_CTE},
l AS (SELECT item_id, 'listings_train' AS split, category_name, price FROM listings_train
      UNION ALL SELECT item_id, 'listings_test', category_name, price FROM listings_test),
z AS (SELECT l.item_id, l.split, s.price_mean AS cat_price, s.price_std AS cat_std,
        CASE WHEN s.price_std = 0 THEN NULL ELSE (l.price - s.price_mean) / s.price_std END AS norm_price,
        CASE WHEN s.log_price_std = 0 THEN NULL ELSE (ln(l.price + 1) - s.log_price_mean) / s.log_price_std END
          AS norm_price_log
      FROM l LEFT JOIN stats s ON l.category_name = s.category_name)
SELECT *, coalesce(norm_price_log, 0.0) AS norm_price_log_filled FROM z
"""

LISTINGS_UNDER_PRICE_SQL = """
SELECT item_id, category_name, price, deal_probability FROM listings_train WHERE price < 100000
"""

SAMPLE_BY_KEY_SQL = f"""
WITH r AS (SELECT item_id, 1 AS pr, 0 AS lr FROM periods_train UNION ALL SELECT item_id, 0, 1 FROM active_train)
SELECT item_id, CAST(sum(pr) AS BIGINT) AS period_rows, CAST(sum(lr) AS BIGINT) AS listing_rows
FROM r WHERE {sql_key_uniform('item_id', 0)} < 0.1 GROUP BY item_id
"""
