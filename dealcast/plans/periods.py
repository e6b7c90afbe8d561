"""Jobs over the period tables: validation, per-item rollup, per-user features,
owners and set overlaps.

The flagship is :func:`user_period_features`: how long and how often each
user's listings stay online, as per-user means of item period features, ready
to join onto labelled listings by ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.functions.numeric import round_half_even
from dealcast.operators import owners as own
from dealcast.operators import periods as per
from dealcast.plans.common import listing_tables, load, period_tables, sql_calendar_parts, sql_is_holiday
from dealcast.sources import store

# ---------------------------------------------------------------------------
# Jobs


def spells_with_quarantine(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Valid, de-duplicated spells of both period tables. Rows breaking date
    order are written, with the rule they break, to ``quarantine/<job>``."""
    periods = per.union_tables(period_tables(spark, tables_dir))
    valid, bad = per.prepare_spells(periods)
    store.write_parquet(bad, store.output_path(spark, "quarantine", job))
    return valid


def item_period_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: counts, durations and calendar parts of its spells."""
    valid = spells_with_quarantine(spark, tables_dir, "item_period_rollup")
    return per.item_rollup(valid)


def item_owner_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One owner per listing over the four listing tables, by table precedence;
    written as the ``item_owner_map`` table."""
    owners = own.item_owner_map(listing_tables(spark, tables_dir))
    return store.write_and_reload(spark, owners, "item_owner_map")


def compute_user_period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = spells_with_quarantine(spark, tables_dir, "user_period_features")
    items = per.item_rollup(valid)
    owners = own.item_owner_map(listing_tables(spark, tables_dir))
    return per.user_means(items, owners).select("user_id", *per.USER_FEATURE_COLUMNS)


def user_period_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per-user means of item period features, written as the
    ``user_period_features`` table (a rerun replaces it)."""
    return store.write_and_reload(spark, compute_user_period_features(spark, tables_dir), "user_period_features")


def period_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and failing per period table and date-order rule; failing
    rows go to ``quarantine/period_constraint_check`` with table and rule."""
    frames = period_tables(spark, tables_dir)
    bad = per.failing_rows(per.union_tables(frames, tag="table_name"))
    store.write_parquet(bad, store.output_path(spark, "quarantine", "period_constraint_check"))
    return per.constraint_counts(frames)


def repeated_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated period rows per table, with their number of copies."""
    return per.repeated_rows(period_tables(spark, tables_dir)).select(
        "table_name", *per.SPELL_COLUMNS, "copies"
    )


def relisted_item_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period row of items with two or more rows in their table."""
    return per.relisted_rows(period_tables(spark, tables_dir)).select(
        "table_name", *per.SPELL_COLUMNS, "item_rows"
    )


def users_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled and scored users without period features: they need cold-start
    features. Counts of their rows in each labelled table."""
    t = load(spark, tables_dir, "listings_train", "listings_test")
    feats = compute_user_period_features(spark, tables_dir).select("user_id")
    rows = per.union_tables({k: v.select("user_id") for k, v in t.items()}, tag="t")
    counts = rows.groupBy("user_id").agg(
        F.count_if(F.col("t") == "listings_train").cast("bigint").alias("train_listings"),
        F.count_if(F.col("t") == "listings_test").cast("bigint").alias("test_listings"),
    )
    return counts.join(feats, "user_id", "left_anti")


def item_set_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venn-region sizes of the items of periods_train, periods_test and all listings."""
    p = period_tables(spark, tables_dir)
    listings = per.union_tables({k: v.select("item_id") for k, v in listing_tables(spark, tables_dir).items()})
    res = own.set_overlap(
        {"in_periods_train": p["periods_train"], "in_periods_test": p["periods_test"], "in_listings": listings},
        "item_id",
    )
    return res.withColumnRenamed("n", "items")


def user_set_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venn-region sizes of the users of listings_train, listings_test and users with history."""
    t = load(spark, tables_dir, "listings_train", "listings_test")
    feats = compute_user_period_features(spark, tables_dir)
    res = own.set_overlap(
        {"in_train": t["listings_train"], "in_test": t["listings_test"], "with_history": feats}, "user_id"
    )
    return res.withColumnRenamed("n", "users")


def user_listing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per listing owner: items per table, items with spells,
    spells, and first and last activation."""
    lt = listing_tables(spark, tables_dir)
    rows = per.union_tables({k: v.select("item_id", "user_id", "activation_date") for k, v in lt.items()}, tag="t")
    per_user = rows.groupBy("user_id").agg(
        *[
            F.count_distinct(F.when(F.col("t") == name, F.col("item_id"))).alias(f"{alias}_items")
            for name, alias in [
                ("listings_train", "train"),
                ("listings_test", "test"),
                ("active_train", "active_train"),
                ("active_test", "active_test"),
            ]
        ],
        F.min("activation_date").alias("first_activation"),
        F.max("activation_date").alias("last_activation"),
    )
    spells = per.union_tables(period_tables(spark, tables_dir)).select(*per.SPELL_COLUMNS).distinct()
    spells_per_item = spells.groupBy("item_id").agg(F.count(F.lit(1)).alias("spells"))
    owners = own.item_owner_map(lt)
    hist = (
        spells_per_item.join(owners, "item_id", "inner")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("items_with_periods"), F.sum("spells").cast("bigint").alias("spells"))
    )
    out = per_user.join(hist, "user_id", "left")
    return out.select(
        "user_id",
        "train_items",
        "test_items",
        "active_train_items",
        "active_test_items",
        F.coalesce("items_with_periods", F.lit(0)).cast("bigint").alias("items_with_periods"),
        F.coalesce("spells", F.lit(0)).cast("bigint").alias("spells"),
        "first_activation",
        "last_activation",
    )


def label_mean_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deal probability against the period history behind a listing.

    Rows with ``grouping`` 'nlisted' hold, per number of valid spells of the
    listing, the labelled listings with spells (``rows``) and their mean
    label. Rows with 'nitems' first average the label over each owner's
    labelled listings, then hold, per owner item count with spells, the owners
    (``rows``) and the mean of their means, so prolific owners weigh once. Rows with 'owner_nlisted' do the
    same per owner's mean number of spells of a listing, rounded half to even.
    The 'all' row is the mean over every labelled listing (``value`` null).
    Listings without a label are left out throughout.
    """
    labelled = (
        load(spark, tables_dir, "listings_train")["listings_train"]
        .select("item_id", "user_id", "deal_probability")
        .filter(F.col("deal_probability").isNotNull())
    )
    valid = spells_with_quarantine(spark, tables_dir, "label_mean_by_history")
    items = per.item_rollup(valid)
    owners = own.item_owner_map(listing_tables(spark, tables_dir))
    users = per.user_means(items, owners).select("user_id", "nitems", "nlisted")

    def summary(df: DataFrame, grouping: str, value) -> DataFrame:
        return df.groupBy(value.alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.avg("y").alias("mean_deal_probability")
        ).select(F.lit(grouping).alias("grouping"), F.col("value").cast("bigint"), "rows", "mean_deal_probability")

    y = F.col("deal_probability").alias("y")
    by_spells = labelled.join(items.select("item_id", "nlisted"), "item_id", "inner").select("nlisted", y)
    per_owner = labelled.groupBy("user_id").agg(F.avg("deal_probability").alias("y"))
    by_items = per_owner.join(users, "user_id", "inner")
    overall = labelled.agg(
        F.count(F.lit(1)).alias("rows"), F.avg("deal_probability").alias("mean_deal_probability")
    ).select(F.lit("all").alias("grouping"), F.lit(None).cast("bigint").alias("value"), "rows", "mean_deal_probability")
    return (
        summary(by_spells, "nlisted", F.col("nlisted"))
        .unionByName(summary(by_items, "nitems", F.col("nitems")))
        .unionByName(summary(by_items, "owner_nlisted", round_half_even("nlisted")))
        .unionByName(overall)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, used by the tests.

_VALID_SPELLS_CTE = """
raw AS (SELECT item_id, activation_date, date_from, date_to FROM periods_train
        UNION ALL SELECT item_id, activation_date, date_from, date_to FROM periods_test),
dedup AS (SELECT DISTINCT item_id, activation_date, date_from, date_to FROM raw),
filled AS (SELECT item_id, coalesce(activation_date, date_from) AS activation_date, date_from, date_to FROM dedup),
valid AS (SELECT *, date_from - activation_date AS dtp, date_to - date_from AS dol,
                 row_number() OVER (PARTITION BY item_id ORDER BY date_from, date_to, activation_date) AS rn_first,
                 row_number() OVER (PARTITION BY item_id ORDER BY date_from DESC, date_to DESC, activation_date DESC) AS rn_last
          FROM filled WHERE date_to >= date_from AND date_from >= activation_date)
"""

ITEM_PERIOD_ROLLUP_SQL = f"""
WITH {_VALID_SPELLS_CTE},
agg AS (
  SELECT item_id, count(*) AS nlisted, sum(dol) AS sum_days_online, avg(dol) AS mean_days_online,
         max(CASE WHEN rn_last = 1 THEN dol END) AS last_days_online,
         sum(dtp) AS sum_days_to_publish, avg(dtp) AS mean_days_to_publish,
         quantile_cont({sql_is_holiday('date_to')}, 0.5) AS median_date_to_isholiday,
         quantile_cont(isodow(date_to) - 1, 0.5) AS median_date_to_wday,
         quantile_cont(dayofyear(date_to), 0.5) AS median_date_to_yday,
         min(date_from) AS start_date, max(date_to) AS end_date,
         max(CASE WHEN rn_first = 1 THEN dtp END) AS f_dtp,
         max(CASE WHEN rn_first = 1 THEN dol END) AS f_dol,
         max(CASE WHEN rn_first = 1 THEN activation_date END) AS f_act,
         max(CASE WHEN rn_first = 1 THEN date_from END) AS f_from,
         max(CASE WHEN rn_first = 1 THEN date_to END) AS f_to
  FROM valid GROUP BY item_id)
SELECT item_id, CAST(nlisted AS BIGINT) AS nlisted, CAST(sum_days_online AS BIGINT) AS sum_days_online,
       mean_days_online, CAST(last_days_online AS INTEGER) AS last_days_online,
       CAST(sum_days_to_publish AS BIGINT) AS sum_days_to_publish, mean_days_to_publish,
       median_date_to_isholiday, median_date_to_wday, median_date_to_yday,
       {sql_calendar_parts('start_date', 'start_date')}, {sql_calendar_parts('end_date', 'end_date')},
       CAST(f_dtp AS INTEGER) AS days_to_publish, CAST(f_dol AS INTEGER) AS days_online,
       {sql_calendar_parts('f_act', 'activation_date')}, {sql_calendar_parts('f_from', 'date_from')},
       {sql_calendar_parts('f_to', 'date_to')}
FROM agg
"""

ITEM_OWNER_MAP_SQL = """
WITH u AS (
  SELECT item_id, user_id, 0 AS p, 'listings_train' AS source FROM listings_train
  UNION ALL SELECT item_id, user_id, 1, 'active_train' FROM active_train
  UNION ALL SELECT item_id, user_id, 2, 'listings_test' FROM listings_test
  UNION ALL SELECT item_id, user_id, 3, 'active_test' FROM active_test),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY p, user_id) AS rn FROM u)
SELECT item_id, user_id, source FROM r WHERE rn = 1
"""

USER_PERIOD_FEATURES_SQL = f"""
WITH items AS ({ITEM_PERIOD_ROLLUP_SQL}),
owners AS ({ITEM_OWNER_MAP_SQL})
SELECT o.user_id, CAST(count(*) AS BIGINT) AS nitems,
  avg(days_to_publish) AS days_to_publish, avg(days_online) AS days_online,
  avg(activation_date_isholiday) AS activation_date_isholiday, avg(activation_date_wday) AS activation_date_wday,
  avg(activation_date_yday) AS activation_date_yday, avg(date_from_isholiday) AS date_from_isholiday,
  avg(date_from_wday) AS date_from_wday, avg(date_from_yday) AS date_from_yday,
  avg(date_to_isholiday) AS date_to_isholiday, avg(date_to_wday) AS date_to_wday, avg(date_to_yday) AS date_to_yday,
  avg(nlisted) AS nlisted, avg(sum_days_online) AS sum_days_online, avg(mean_days_online) AS mean_days_online,
  avg(last_days_online) AS last_days_online, avg(sum_days_to_publish) AS sum_days_to_publish,
  avg(mean_days_to_publish) AS mean_days_to_publish, avg(median_date_to_isholiday) AS median_date_to_isholiday,
  avg(median_date_to_wday) AS median_date_to_wday, avg(median_date_to_yday) AS median_date_to_yday,
  avg(start_date_isholiday) AS start_date_isholiday, avg(start_date_wday) AS start_date_wday,
  avg(start_date_yday) AS start_date_yday, avg(end_date_isholiday) AS end_date_isholiday,
  avg(end_date_wday) AS end_date_wday, avg(end_date_yday) AS end_date_yday
FROM items i JOIN owners o ON i.item_id = o.item_id
GROUP BY o.user_id
"""

PERIOD_CONSTRAINT_CHECK_SQL = """
WITH t AS (
  SELECT 'periods_train' AS table_name, * FROM periods_train
  UNION ALL SELECT 'periods_test', * FROM periods_test)
SELECT table_name, 'date_to_ge_date_from' AS rule, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE NOT coalesce(date_to >= date_from, false)) AS BIGINT) AS rows_failing
FROM t GROUP BY table_name
UNION ALL
SELECT table_name, 'date_from_ge_activation_date', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT coalesce(date_from >= activation_date, false)) AS BIGINT)
FROM t GROUP BY table_name
"""

REPEATED_PERIOD_ROWS_SQL = """
WITH t AS (
  SELECT 'periods_train' AS table_name, item_id, activation_date, date_from, date_to FROM periods_train
  UNION ALL SELECT 'periods_test', item_id, activation_date, date_from, date_to FROM periods_test)
SELECT table_name, item_id, activation_date, date_from, date_to, CAST(count(*) AS BIGINT) AS copies
FROM t GROUP BY ALL HAVING count(*) >= 2
"""

RELISTED_ITEM_PERIODS_SQL = """
WITH t AS (
  SELECT 'periods_train' AS table_name, item_id, activation_date, date_from, date_to FROM periods_train
  UNION ALL SELECT 'periods_test', item_id, activation_date, date_from, date_to FROM periods_test),
c AS (SELECT *, count(*) OVER (PARTITION BY table_name, item_id) AS item_rows FROM t)
SELECT table_name, item_id, activation_date, date_from, date_to, CAST(item_rows AS BIGINT) AS item_rows
FROM c WHERE item_rows >= 2
"""

USERS_WITHOUT_HISTORY_SQL = f"""
WITH feats AS ({USER_PERIOD_FEATURES_SQL}),
r AS (SELECT user_id, 1 AS tr, 0 AS te FROM listings_train UNION ALL SELECT user_id, 0, 1 FROM listings_test)
SELECT user_id, CAST(sum(tr) AS BIGINT) AS train_listings, CAST(sum(te) AS BIGINT) AS test_listings
FROM r WHERE user_id NOT IN (SELECT user_id FROM feats)
GROUP BY user_id
"""

ITEM_SET_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT item_id FROM periods_train),
b AS (SELECT DISTINCT item_id FROM periods_test),
c AS (SELECT item_id FROM listings_train UNION SELECT item_id FROM active_train
      UNION SELECT item_id FROM listings_test UNION SELECT item_id FROM active_test),
k AS (SELECT item_id FROM a UNION SELECT item_id FROM b UNION SELECT item_id FROM c)
SELECT k.item_id IN (SELECT item_id FROM a) AS in_periods_train,
       k.item_id IN (SELECT item_id FROM b) AS in_periods_test,
       k.item_id IN (SELECT item_id FROM c) AS in_listings,
       CAST(count(*) AS BIGINT) AS items
FROM k GROUP BY ALL
"""

USER_SET_OVERLAP_SQL = f"""
WITH h AS (SELECT user_id FROM ({USER_PERIOD_FEATURES_SQL})),
a AS (SELECT DISTINCT user_id FROM listings_train),
b AS (SELECT DISTINCT user_id FROM listings_test),
k AS (SELECT user_id FROM a UNION SELECT user_id FROM b UNION SELECT user_id FROM h)
SELECT k.user_id IN (SELECT user_id FROM a) AS in_train,
       k.user_id IN (SELECT user_id FROM b) AS in_test,
       k.user_id IN (SELECT user_id FROM h) AS with_history,
       CAST(count(*) AS BIGINT) AS users
FROM k GROUP BY ALL
"""

USER_LISTING_SUMMARY_SQL = f"""
WITH l AS (
  SELECT 'listings_train' AS t, item_id, user_id, activation_date FROM listings_train
  UNION ALL SELECT 'listings_test', item_id, user_id, activation_date FROM listings_test
  UNION ALL SELECT 'active_train', item_id, user_id, activation_date FROM active_train
  UNION ALL SELECT 'active_test', item_id, user_id, activation_date FROM active_test),
pu AS (SELECT user_id,
         count(DISTINCT item_id) FILTER (WHERE t = 'listings_train') AS train_items,
         count(DISTINCT item_id) FILTER (WHERE t = 'listings_test') AS test_items,
         count(DISTINCT item_id) FILTER (WHERE t = 'active_train') AS active_train_items,
         count(DISTINCT item_id) FILTER (WHERE t = 'active_test') AS active_test_items,
         min(activation_date) AS first_activation, max(activation_date) AS last_activation
       FROM l GROUP BY user_id),
sp AS (SELECT item_id, count(*) AS spells FROM (
         SELECT DISTINCT item_id, activation_date, date_from, date_to FROM (
           SELECT * FROM periods_train UNION ALL SELECT * FROM periods_test)) GROUP BY item_id),
owners AS ({ITEM_OWNER_MAP_SQL}),
h AS (SELECT o.user_id, count(*) AS items_with_periods, sum(spells) AS spells
      FROM sp JOIN owners o ON sp.item_id = o.item_id GROUP BY o.user_id)
SELECT pu.user_id, CAST(train_items AS BIGINT) AS train_items, CAST(test_items AS BIGINT) AS test_items,
       CAST(active_train_items AS BIGINT) AS active_train_items, CAST(active_test_items AS BIGINT) AS active_test_items,
       CAST(coalesce(items_with_periods, 0) AS BIGINT) AS items_with_periods,
       CAST(coalesce(spells, 0) AS BIGINT) AS spells, first_activation, last_activation
FROM pu LEFT JOIN h ON pu.user_id = h.user_id
"""

LABEL_MEAN_BY_HISTORY_SQL = f"""
WITH items AS ({ITEM_PERIOD_ROLLUP_SQL}),
users AS ({USER_PERIOD_FEATURES_SQL}),
lab AS (SELECT item_id, user_id, deal_probability AS y FROM listings_train WHERE deal_probability IS NOT NULL),
owner_means AS (SELECT user_id, avg(y) AS y FROM lab GROUP BY user_id)
SELECT 'nlisted' AS grouping, CAST(i.nlisted AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS rows,
       avg(l.y) AS mean_deal_probability
FROM lab l JOIN items i ON l.item_id = i.item_id GROUP BY i.nlisted
UNION ALL
SELECT 'nitems', CAST(u.nitems AS BIGINT), CAST(count(*) AS BIGINT), avg(m.y)
FROM owner_means m JOIN users u ON m.user_id = u.user_id GROUP BY u.nitems
UNION ALL
SELECT 'owner_nlisted', CAST(round_even(u.nlisted, 0) AS BIGINT), CAST(count(*) AS BIGINT), avg(m.y)
FROM owner_means m JOIN users u ON m.user_id = u.user_id GROUP BY round_even(u.nlisted, 0)
UNION ALL
SELECT 'all', CAST(NULL AS BIGINT), CAST(count(*) AS BIGINT), avg(y) FROM lab
"""
