"""Feature jobs for labelled and test listings: gap filling, calendar parts,
missing flags, categorical codes and one-hot levels, label translation, and
the time-ordered splits used for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.dates import calendar_parts
from dealcast.operators import encode as enc
from dealcast.operators import ordering as order
from dealcast.operators import periods as per
from dealcast.operators.quantiles import exact_scalar_quantile
from dealcast.operators.relational import scalar_row
from dealcast.operators.sampling import key_sample_flag, sql_key_uniform
from dealcast.plans.common import load, sql_calendar_parts
from dealcast.sources import store

CATEGORICAL = ["region", "city", "parent_category_name", "category_name", "user_type"]
FLAGGED = ["description", "param_1", "param_2", "param_3", "image", "image_top_1"]


def labelled_and_test(spark: SparkSession, tables_dir: str, cols: list[str] | None = None) -> DataFrame:
    """listings_train and listings_test as one frame with ``split``."""
    t = load(spark, tables_dir, "listings_train", "listings_test")
    if cols:
        t = {k: v.select(*[c for c in cols if c in v.columns]) for k, v in t.items()}
    return per.union_tables(t, tag="split")


def listing_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill sequence number, price and user type gaps with statistics of the
    labelled table: exact median, mean and most frequent value."""
    train = load(spark, tables_dir, "listings_train")["listings_train"]
    s = scalar_row(train.agg(F.avg("price").alias("price"), F.mode("user_type", True).alias("ut")))
    s["seq"] = exact_scalar_quantile(train, "item_seq_number", 0.5)
    rows = labelled_and_test(spark, tables_dir, ["item_id", "item_seq_number", "price", "user_type"])
    return rows.select(
        "item_id",
        F.coalesce(F.col("item_seq_number").cast("double"), F.lit(s["seq"]).cast("double")).alias("item_seq_number"),
        F.coalesce(F.col("price"), F.lit(s["price"]).cast("double")).alias("price"),
        F.coalesce(F.col("user_type"), F.lit(s["ut"]).cast("string")).alias("user_type"),
    )


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_and_test(spark, tables_dir, ["item_id", "activation_date"])
    return rows.select("item_id", "split", *calendar_parts(F.col("activation_date"), "activation_date"))


def listing_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flag, weekday and day of year of each labelled and test listing."""
    return calendar_features(spark, tables_dir)


def missing_flag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_and_test(spark, tables_dir, ["item_id"] + FLAGGED)
    return rows.select(
        "item_id", *enc.missing_flags(rows, FLAGGED), F.col("description").isNotNull().cast("int").alias("has_desc")
    )


def listing_missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value flags of labelled and test listings for the tabular model."""
    return missing_flag_features(spark, tables_dir)


def fitted_levels(spark: SparkSession, tables_dir: str, cols: list[str] = CATEGORICAL) -> DataFrame:
    train = load(spark, tables_dir, "listings_train")["listings_train"]
    return enc.fit_levels(train, cols)


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of the categorical columns fitted on labelled listings;
    -1 for null or unseen values."""
    levels = fitted_levels(spark, tables_dir)
    rows = labelled_and_test(spark, tables_dir, ["item_id"] + CATEGORICAL)
    return enc.apply_codes(rows, levels, CATEGORICAL, ["item_id"])


def listing_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot indicators in long form, test aligned to the training levels."""
    levels = fitted_levels(spark, tables_dir)
    rows = labelled_and_test(spark, tables_dir, ["item_id"] + CATEGORICAL)
    return enc.one_hot_long(rows, levels, CATEGORICAL)


LABEL_KINDS = {"region": "region", "parent_category_name": "parent_category", "category_name": "category"}


class MissingGloss(KeyError):
    """A label has no glossary entry and the caller asked to fail."""


def listing_label_translation(spark: SparkSession, tables_dir: str, on_missing: str = "null") -> DataFrame:
    """English names of region, section and category of labelled listings.
    Labels without a gloss are written, with their kind, to
    ``reports/listing_label_translation_missing``; ``on_missing`` decides what
    their rows get: ``null`` (default), ``keep`` (the original label) or
    ``raise`` (fail the job)."""
    if on_missing not in ("null", "keep", "raise"):
        raise ValueError(f"on_missing must be null, keep or raise, not {on_missing!r}")
    t = load(spark, tables_dir, "listings_train", "glossary")
    df, gl = t["listings_train"], t["glossary"]
    out = df.select("item_id", *LABEL_KINDS)
    for col, kind in LABEL_KINDS.items():
        g = gl.filter(F.col("kind") == kind).select(F.col("source").alias(col), F.col("target").alias(f"{col}_en"))
        out = out.join(g, col, "left")
    missing = per.union_tables(
        {
            kind: out.filter(F.col(col).isNotNull() & F.col(f"{col}_en").isNull()).select(F.col(col).alias("label"))
            for col, kind in LABEL_KINDS.items()
        },
        tag="kind",
    ).distinct()
    store.write_parquet(missing, store.output_path(spark, "reports", "listing_label_translation_missing"))
    if on_missing == "raise":
        gaps = spark.read.parquet(store.output_path(spark, "reports", "listing_label_translation_missing")).limit(20).collect()
        if gaps:
            raise MissingGloss(f"labels without a gloss: {[(r.kind, r.label) for r in gaps]}")
    if on_missing == "keep":
        return out.select("item_id", *[F.coalesce(f"{c}_en", c).alias(f"{c}_en") for c in LABEL_KINDS])
    return out.select("item_id", *[f"{c}_en" for c in LABEL_KINDS])


def positioned_train(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """listings_train with 0-based positions in (activation_date, item_id)
    order, null dates last, and the row count."""
    train = load(spark, tables_dir, "listings_train")["listings_train"]
    n = train.count()
    return order.with_positions(train, "activation_date", "item_id"), n


def time_holdout(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The latest fifth (k = 4) of labelled listings in time order is the test set."""
    pos, n = positioned_train(spark, tables_dir)
    return order.holdout_flags(pos.select("item_id", "position"), n, k).select("item_id", "position", "is_test")


def time_series_folds(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Expanding-window folds over labelled listings in time order."""
    pos, n = positioned_train(spark, tables_dir)
    folds = order.fold_roles(pos.select("item_id", "position"), n, k)
    return folds.select(F.col("fold").cast("int"), "item_id", "role")


def listing_row_slice(spark: SparkSession, tables_dir: str, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Positions [start, stop) of labelled listings in date order; by default
    the last third."""
    pos, n = positioned_train(spark, tables_dir)
    start = (2 * n) // 3 if start is None else start
    stop = n if stop is None else stop
    return pos.filter((F.col("position") >= start) & (F.col("position") < stop)).select("position", "item_id")


def random_split(df: DataFrame, test_share: float, seed: int, key: str = "item_id") -> DataFrame:
    return df.withColumn("is_test", key_sample_flag(key, test_share, seed))


def listing_random_split(spark: SparkSession, tables_dir: str, test_share: float = 0.25, seed: int = 0) -> DataFrame:
    """Seeded split of labelled listings by item-id hash: stable under reruns
    and repartitioning."""
    train = load(spark, tables_dir, "listings_train")["listings_train"]
    return random_split(train.select("item_id"), test_share, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

LISTING_GAP_FILL_SQL = """
WITH s AS (SELECT quantile_cont(item_seq_number, 0.5) AS seq, avg(price) AS price,
                  (SELECT user_type FROM listings_train WHERE user_type IS NOT NULL GROUP BY user_type
                   ORDER BY count(*) DESC, user_type LIMIT 1) AS ut FROM listings_train),
r AS (SELECT item_id, item_seq_number, price, user_type FROM listings_train
      UNION ALL SELECT item_id, item_seq_number, price, user_type FROM listings_test)
SELECT item_id, coalesce(CAST(item_seq_number AS DOUBLE), s.seq) AS item_seq_number,
       coalesce(r.price, s.price) AS price, coalesce(user_type, s.ut) AS user_type FROM r, s
"""

LISTING_CALENDAR_FEATURES_SQL = f"""
SELECT item_id, split, {sql_calendar_parts('activation_date', 'activation_date')} FROM (
  SELECT item_id, 'listings_train' AS split, activation_date FROM listings_train
  UNION ALL SELECT item_id, 'listings_test', activation_date FROM listings_test)
"""

LISTING_MISSING_FLAGS_SQL = """
SELECT item_id, CAST(description IS NULL AS INTEGER) AS description_missing,
       CAST(param_1 IS NULL AS INTEGER) AS param_1_missing, CAST(param_2 IS NULL AS INTEGER) AS param_2_missing,
       CAST(param_3 IS NULL AS INTEGER) AS param_3_missing, CAST(image IS NULL AS INTEGER) AS image_missing,
       CAST(image_top_1 IS NULL AS INTEGER) AS image_top_1_missing, CAST(description IS NOT NULL AS INTEGER) AS has_desc
FROM (SELECT * FROM listings_train UNION ALL BY NAME SELECT * FROM listings_test)
"""

_CODE_COLS = ["region", "city", "parent_category_name", "category_name", "user_type"]

CATEGORY_CODES_SQL = (
    "WITH r AS (SELECT item_id, region, city, parent_category_name, category_name, user_type FROM listings_train "
    "UNION ALL SELECT item_id, region, city, parent_category_name, category_name, user_type FROM listings_test), "
    + ", ".join(
        f"m_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM "
        f"(SELECT DISTINCT {c} AS v FROM listings_train WHERE {c} IS NOT NULL))"
        for c in _CODE_COLS
    )
    + " SELECT item_id, "
    + ", ".join(f"coalesce(m_{c}.code, -1) AS {c}_code" for c in _CODE_COLS)
    + " FROM r "
    + " ".join(f"LEFT JOIN m_{c} ON r.{c} = m_{c}.v" for c in _CODE_COLS)
)

LISTING_ONE_HOT_SQL = (
    "WITH r AS (SELECT item_id, region, city, parent_category_name, category_name, user_type FROM listings_train "
    "UNION ALL SELECT item_id, region, city, parent_category_name, category_name, user_type FROM listings_test), "
    "lv AS ("
    + " UNION ".join(f"SELECT DISTINCT '{c}' AS col, {c} AS v FROM listings_train WHERE {c} IS NOT NULL" for c in _CODE_COLS)
    + "), long AS ("
    + " UNION ALL ".join(f"SELECT item_id, '{c}' AS col, {c} AS v FROM r" for c in _CODE_COLS)
    + ") SELECT item_id, col || '_' || long.v AS feature FROM long JOIN lv USING (col, v)"
)

LISTING_LABEL_TRANSLATION_SQL = """
SELECT l.item_id, g1.target AS region_en, g2.target AS parent_category_name_en, g3.target AS category_name_en
FROM listings_train l
LEFT JOIN glossary g1 ON g1.kind = 'region' AND g1.source = l.region
LEFT JOIN glossary g2 ON g2.kind = 'parent_category' AND g2.source = l.parent_category_name
LEFT JOIN glossary g3 ON g3.kind = 'category' AND g3.source = l.category_name
"""

_POSITIONS_CTE = """
p AS (SELECT item_id, CAST(row_number() OVER (ORDER BY activation_date NULLS LAST, item_id) - 1 AS BIGINT) AS position,
             count(*) OVER () AS n FROM listings_train)
"""

TIME_HOLDOUT_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT item_id, position, position >= n - n // 5 AS is_test FROM p
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH {_POSITIONS_CTE},
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(3))
SELECT fold, item_id, CASE WHEN position >= n - (3 - fold) * (n // 4) THEN 'test' ELSE 'train' END AS role
FROM p, f WHERE position < n - (3 - fold - 1) * (n // 4)
"""

LISTING_ROW_SLICE_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT position, item_id FROM p WHERE position >= (2 * n) // 3 AND position < n
"""

LISTING_RANDOM_SPLIT_SQL = f"""
SELECT item_id, {sql_key_uniform('item_id', 0)} < 0.25 AS is_test FROM listings_train
"""
