"""The model table: labelled and test listings with price, calendar, text and
owner-history features, assembled by key joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.dates import calendar_parts
from dealcast.operators import periods as per
from dealcast.plans.common import load
from dealcast.plans.listings import LISTING_PRICE_NORMALIZATION_SQL, normalized_prices
from dealcast.plans.periods import USER_PERIOD_FEATURES_SQL, user_period_features
from dealcast.sources import store


def training_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per labelled and test listing with its model features, joined
    on item_id and (for owner history) user_id; written as
    ``training_feature_table``."""
    t = load(spark, tables_dir, "listings_train", "listings_test")
    rows = per.union_tables(
        {k: v.select("item_id", "user_id", "title", "description", "item_seq_number", "activation_date",
                     *(["deal_probability"] if "deal_probability" in v.columns else []))
         for k, v in t.items()},
        tag="split",
    )
    norm = normalized_prices(spark, tables_dir).select("item_id", "norm_price_log")
    # A stored table, not the aggregate itself: adaptive execution can then spread an owner with many listings over several tasks.
    users = user_period_features(spark, tables_dir).select("user_id", "nitems", "mean_days_online", "nlisted")
    out = rows.join(norm, "item_id", "left").join(users, "user_id", "left")
    parts = calendar_parts(F.col("activation_date"), "activation_date")
    table = out.select(
        "item_id",
        "split",
        "deal_probability",
        "norm_price_log",
        "item_seq_number",
        F.col("description").isNotNull().cast("int").alias("has_desc"),
        parts[1],
        parts[2],
        F.char_length(F.coalesce("title", F.lit("na"))).alias("char_len_title"),
        F.char_length(F.coalesce("description", F.lit("na"))).alias("char_len_desc"),
        "nitems",
        "mean_days_online",
        "nlisted",
    )
    return store.write_and_reload(spark, table, "training_feature_table")


TRAINING_FEATURE_TABLE_SQL = f"""
WITH r AS (SELECT item_id, 'listings_train' AS split, user_id, title, description, item_seq_number, activation_date,
                  deal_probability FROM listings_train
           UNION ALL SELECT item_id, 'listings_test', user_id, title, description, item_seq_number, activation_date,
                  NULL FROM listings_test),
z AS ({LISTING_PRICE_NORMALIZATION_SQL}),
u AS ({USER_PERIOD_FEATURES_SQL})
SELECT r.item_id, r.split, r.deal_probability, z.norm_price_log, r.item_seq_number,
       CAST(r.description IS NOT NULL AS INTEGER) AS has_desc,
       CAST(isodow(r.activation_date) - 1 AS INTEGER) AS activation_date_wday,
       CAST(dayofyear(r.activation_date) AS INTEGER) AS activation_date_yday,
       CAST(length(coalesce(r.title, 'na')) AS INTEGER) AS char_len_title,
       CAST(length(coalesce(r.description, 'na')) AS INTEGER) AS char_len_desc,
       u.nitems, u.mean_days_online, u.nlisted
FROM r LEFT JOIN z ON r.item_id = z.item_id LEFT JOIN u ON r.user_id = u.user_id
"""
