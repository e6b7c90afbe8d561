"""The market around a listing over time: what its owner had done before, whom it competes with, and how many
listings are online."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.operators import periods as per
from dealcast.operators.ordering import running_totals_desc
from dealcast.operators.owners import item_owner_map
from dealcast.operators.timeline import merged_spans, next_day, running
from dealcast.plans.common import listing_tables, load, period_tables
from dealcast.plans.periods import ITEM_OWNER_MAP_SQL
from dealcast.sources import store


def _placed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    tables = load(spark, tables_dir, "listings_train", "listings_test")
    return per.union_tables({n: t.select("item_id", "user_id", "activation_date", *columns) for n, t in tables.items()}, tag="split")


def _spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    spells = per.union_tables(period_tables(spark, tables_dir)).select("item_id", "date_from", "date_to")
    return spells.filter(F.col("date_to") >= F.col("date_from")).distinct()


def owner_history_at_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each listing's owner on the day it was placed, written as ``owner_history_at_listing``.

    Only spells that started before that day count, so the features never look ahead. Every spell adds to its owner's totals
    from the day after it starts, and again from the day after it ends; the totals are summed per owner and day, then run along the
    days on which something changed or a listing was placed."""
    spells = _spells(spark, tables_dir).checkpoint()
    placed = _placed(spark, tables_dir)
    started, ended = F.date_add("date_from", 1), F.date_add("date_to", 1)
    one, zero = F.lit(1), F.lit(0)
    totals = ["spells", "items", "online_items", "ended_spells", "days_online"]

    def event(rows: DataFrame, day, last_start=None, **changes) -> DataFrame:
        values = [changes.get(name, zero).cast("long").alias(name) for name in totals]
        return rows.select("item_id", day.alias("day"), *values, (F.lit(None) if last_start is None else last_start).cast("date").alias("last_start"))

    online = merged_spans(spells.withColumn("date_from", started), "item_id")
    first = spells.groupBy("item_id").agg(F.min("date_from").alias("date_from"))
    events = [
        event(spells, started, F.col("date_from"), spells=one),
        event(first, started, items=one),
        event(online, F.col("date_from"), online_items=one),
        event(online, ended, online_items=-one),
        event(spells, ended, ended_spells=one, days_online=F.datediff("date_to", "date_from")),
    ]
    owners = item_owner_map(listing_tables(spark, tables_dir)).select("item_id", "user_id")
    changes = per.union_tables(dict(enumerate(events))).join(owners, "item_id").drop("item_id")
    asked = placed.select("user_id", F.col("activation_date").alias("day")).distinct()
    by_day = changes.unionByName(asked, allowMissingColumns=True).groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in totals], F.max("last_start").alias("last_start"))
    known = by_day.select(
        "user_id", F.col("day").alias("activation_date"), *[running(F.sum(c), "user_id").alias(c) for c in totals],
        running(F.max("last_start"), "user_id").alias("last_start"))
    out = placed.join(known, ["user_id", "activation_date"], "left").select(
        "split", "item_id", *[F.coalesce(c, zero).alias(c) for c in totals[:4]],
        F.try_divide("days_online", "ended_spells").alias("mean_days_online"),
        F.datediff("activation_date", "last_start").alias("days_since_last_start"))
    return store.write_and_reload(spark, out, "owner_history_at_listing")


def listings_online_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings of each category were online on each day, and how many started and ended a spell.

    An item's overlapping spells are merged first, so it counts once a day. Each span is two events, a start and an end;
    their running sum is the number online, which holds until the category's next event."""
    spells = _spells(spark, tables_dir).checkpoint()
    categories = per.union_tables({n: t.select("item_id", "category_name") for n, t in listing_tables(spark, tables_dir).items()})
    categories = categories.groupBy("item_id").agg(F.min("category_name").alias("category_name"))
    spans = merged_spans(spells, "item_id")

    def event(rows: DataFrame, day, online: int = 0, started: int = 0, ended: int = 0) -> DataFrame:
        return rows.select("item_id", day.alias("day"), *[F.lit(v).alias(n) for n, v in (("online", online), ("started", started), ("ended", ended))])

    events = per.union_tables(dict(enumerate([
        event(spans, F.col("date_from"), online=1),
        event(spans, F.date_add("date_to", 1), online=-1),
        event(spells.select("item_id", "date_from").distinct(), F.col("date_from"), started=1),
        event(spells.select("item_id", "date_to").distinct(), F.col("date_to"), ended=1),
    ])))
    counts = events.join(categories, "item_id", "left").groupBy("category_name", "day").agg(*[F.sum(c).alias(c) for c in ("online", "started", "ended")])
    held = counts.select("category_name", "day", running(F.sum("online"), "category_name").alias("online"), "started", "ended",
                         next_day("category_name").alias("until")).filter(F.col("online") > 0)
    days = held.select("*", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("on"))
    that_day = F.col("on") == F.col("day")
    return days.select(F.col("on").alias("day"), "category_name", "online",
                       *[F.when(that_day, F.col(c)).otherwise(0).cast("long").alias(c) for c in ("started", "ended")])


# ---------------------------------------------------------------------------
# Rivals

UNPRICED = float("inf")
RANK_BLOCK = 64


def _offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active items per area (category and region) and seller: the item's lowest price over all sellers (``lowest``) and over the
    other ones (``elsewhere``, null when there are none). Items without a price have an infinite one. One of an item's rows in an area is ``counted``."""
    tables = load(spark, tables_dir, "active_train", "active_test")
    columns = ["category_name", "region", "item_id", "user_id"]
    rows = per.union_tables({n: t.select(*columns, "price") for n, t in tables.items()}).filter(F.col("category_name").isNotNull())
    sellers = rows.groupBy(columns).agg(F.coalesce(F.min("price"), F.lit(UNPRICED)).alias("price"))
    from pyspark.sql import Window

    item = Window.partitionBy("category_name", "region", "item_id")
    by_price = item.orderBy("price", "user_id")
    lowest = F.min("price").over(item)
    counted = F.row_number().over(by_price) == 1
    elsewhere = F.when(counted, F.lead("price").over(by_price)).otherwise(lowest)
    return sellers.select(_area(), "item_id", "user_id", lowest.alias("lowest"), elsewhere.alias("elsewhere"), counted.alias("counted"))


def _area() -> Column:
    return F.struct("category_name", "region").alias("area")


def _online_at(offers: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """``offers`` with each ``place`` of the same ``keys`` on whose day the item is online.

    The places of a key, one a day at most, are gathered first, so that an item meets them in one row and is never
    moved day by day."""
    asked = places.groupBy(keys).agg(F.collect_list(F.struct("day", "place")).alias("asked"))
    that_day = F.filter("asked", lambda p: p["day"].between(F.col("date_from"), F.col("date_to")))
    return offers.join(asked, keys).withColumn("place", F.explode(that_day["place"])).drop("asked")


def _price_at_rank(prices: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (place, ``rank``) with the price that holds the rank. Each price covers the blocks of ranks from ``below``
    on, so a rank meets the few prices of its block only."""
    block = F.explode(F.sequence(F.floor(F.col("below") / RANK_BLOCK), F.floor((F.col("below") + F.col("n") - 1) / RANK_BLOCK))).alias("block")
    held = prices.filter(F.col("n") > 0).select("place", "price", "below", "n", block)
    wanted = asked.select("place", "rank").distinct().withColumn("block", F.floor(F.col("rank") / RANK_BLOCK))
    hit = (F.col("rank") >= F.col("below")) & (F.col("rank") < F.col("below") + F.col("n"))
    return wanted.join(held, ["place", "block"]).filter(hit).select("place", "rank", "price")


def _below(counts: DataFrame, group: str) -> DataFrame:
    """Adds to rows of ``group``, ``price`` and ``n`` the sum of ``n`` over the group's lower prices, as ``below``."""
    from_lowest = counts.withColumn("_order", -F.col("price")).checkpoint()
    return running_totals_desc(from_lowest, group, "_order", ["n"]).select(group, "price", "n", (F.col("cum_n") - F.col("n")).alias("below"))


def price_among_rivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rival items online in a listing's category and region on the day it is placed, how many are cheaper, and their median price.

    Listings are never paired with their rivals. The items online at a place (category, region and day, by number) are counted by
    price once, before they are moved. A seller's own items are then taken out again by a few corrections: steps at their prices. The price of rank r
    among the rivals lies behind the last step with at most r rivals below it, and a count of ranks from there finds it.
    A listing that other sellers offer too takes out one more price, its own."""
    placed = _placed(spark, tables_dir, "category_name", "region", "price").withColumnRenamed("activation_date", "day")
    placed = placed.withColumn("area", F.when(F.col("category_name").isNotNull(), _area())).drop("category_name", "region")
    places = placed.filter(F.col("area").isNotNull()).select("area", "day").distinct().withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.join(places, ["area", "day"], "left").checkpoint()
    asking = placed.filter(F.col("place").isNotNull()).select("area", "day", "place", "user_id").distinct()
    sellers = asking.select("place", "user_id")
    spans = merged_spans(per.union_tables(period_tables(spark, tables_dir)), "item_id")
    offers = _offers(spark, tables_dir).join(spans, "item_id").checkpoint()

    def entries(rows: DataFrame, keys: list[str], price: str, n: int) -> DataFrame:
        return rows.select(*keys, F.col(price).alias("price"), F.lit(n).alias("n"))

    items = _online_at(offers.filter("counted").select("area", "lowest", "date_from", "date_to"), places, ["area"])
    own = _online_at(offers, asking, ["area", "user_id"])
    keys = ["place", "user_id"]
    steps = entries(own, keys, "lowest", -1).unionByName(entries(own.filter(F.col("elsewhere").isNotNull()), keys, "elsewhere", 1))
    asked_prices = entries(placed.filter(F.col("place").isNotNull() & F.col("price").isNotNull()), keys, "price", 0)
    is_priced = F.col("price") < UNPRICED

    def sums(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.groupBy(by).agg(F.sum("n").alias("rivals"), F.sum(F.when(is_priced, F.col("n")).otherwise(0)).alias("priced_rivals"))

    # Everyone's items by price; prices that are only asked for count 0.
    everyone = entries(items, ["place"], "lowest", 1)
    prices = everyone.unionByName(entries(steps.unionByName(asked_prices), ["place"], "price", 0)).filter(is_priced)
    prices = _below(prices.groupBy("place", "price").agg(F.sum("n").alias("n")), "place").checkpoint()
    corrections = steps.unionByName(asked_prices).filter(is_priced).withColumn("seller", F.struct("place", "user_id"))
    corrections = _below(corrections.groupBy("seller", "price").agg(F.sum("n").alias("n")), "seller")
    corrections = corrections.select("seller.*", "price", "n", F.col("below").alias("own_below")).join(prices.select("place", "price", "below"), ["place", "price"])
    corrections = corrections.select(*keys, "price", (F.col("below") + F.col("own_below")).alias("cheaper"), (F.col("own_below") + F.col("n")).alias("shift")).checkpoint()

    totals = sums(everyone, ["place"]).unionByName(sums(steps, keys), allowMissingColumns=True)
    shared = totals.filter(F.col("user_id").isNull()).drop("user_id")
    taken = totals.filter(F.col("user_id").isNotNull()).select(*keys, F.col("rivals").alias("own"), F.col("priced_rivals").alias("own_priced"))
    counts = sellers.join(shared, "place").join(taken, keys, "left").select(
        *keys, (F.col("rivals") + F.coalesce("own", F.lit(0))).alias("rivals"), (F.col("priced_rivals") + F.coalesce("own_priced", F.lit(0))).alias("priced_rivals"))

    # The middle ranks, and their neighbours for listings that take out one more price.
    n = F.col("priced_rivals")
    ranks = F.explode(F.sequence(F.greatest(F.floor((n - 2) / 2), F.lit(0)), F.least(F.floor((n + 1) / 2), n - 1))).alias("r")
    wanted = counts.filter(n > 0).select(*keys, ranks)
    behind = wanted.join(corrections.filter(F.col("cheaper").isNotNull()), keys, "left").groupBy(*keys, "r").agg(
        F.max(F.when(F.col("cheaper") <= F.col("r"), F.struct("price", "shift"))).alias("step"))
    behind = behind.withColumn("rank", F.col("r") - F.coalesce("step.shift", F.lit(0))).checkpoint()
    found = behind.join(_price_at_rank(prices, behind), ["place", "rank"], "left")
    middle = found.groupBy(keys).agg(F.map_from_entries(F.collect_list(F.struct("r", F.greatest("step.price", "price")))).alias("at"))

    also = placed.select("split", "item_id", "area", "day", F.col("user_id").alias("seller")).join(offers, ["area", "item_id"])
    also = also.filter(F.col("day").between(F.col("date_from"), F.col("date_to")))
    also = also.groupBy("split", "item_id").agg(F.min(F.when(F.col("user_id") == F.col("seller"), F.struct(F.lit(0), "elsewhere"))
                                                      .otherwise(F.struct(F.lit(1), F.col("lowest").alias("elsewhere")))).alias("x"))
    also = also.select("split", "item_id", F.col("x.elsewhere").alias("itself"))

    rows = placed.join(also, ["split", "item_id"], "left").join(counts, keys, "left").join(middle, keys, "left")
    rows = rows.join(corrections.select(*keys, "price", "cheaper"), [*keys, "price"], "left")
    out = F.col("itself").isNotNull().cast("long")
    out_priced = F.coalesce(F.col("itself") < UNPRICED, F.lit(False)).cast("long")
    left = n - out_priced

    def at(rank):
        here = F.element_at("at", rank)
        return F.when((out_priced == 1) & (here >= F.col("itself")), F.element_at("at", rank + 1)).otherwise(here)

    cheaper = F.coalesce("cheaper", F.lit(0)) - F.coalesce((F.col("itself") < F.col("price")).cast("long"), F.lit(0))
    return rows.select(
        "split", "item_id", F.coalesce(F.col("rivals") - out, F.lit(0)).cast("long").alias("rivals"), F.coalesce(left, F.lit(0)).cast("long").alias("priced_rivals"),
        F.when(F.col("price").isNotNull(), cheaper).cast("long").alias("cheaper_rivals"),
        F.when(left > 0, (at(F.floor((left - 1) / 2)) + at(F.floor(left / 2))) / 2).alias("median_rival_price"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_PLACED_CTE = """
placed AS (SELECT 'listings_train' AS split, item_id, user_id, activation_date, category_name, region, price FROM listings_train
           UNION ALL SELECT 'listings_test', item_id, user_id, activation_date, category_name, region, price FROM listings_test)
"""
_SPELLS_CTE = """
spells AS (SELECT DISTINCT item_id, date_from, date_to
           FROM (SELECT * FROM periods_train UNION ALL SELECT * FROM periods_test) WHERE date_to >= date_from)
"""

OWNER_HISTORY_AT_LISTING_SQL = f"""
WITH {_PLACED_CTE}, {_SPELLS_CTE},
owned AS (SELECT o.user_id, s.* FROM spells s JOIN ({ITEM_OWNER_MAP_SQL}) o ON s.item_id = o.item_id)
SELECT p.split, p.item_id, CAST(count(o.item_id) AS BIGINT) AS spells, CAST(count(DISTINCT o.item_id) AS BIGINT) AS items,
       CAST(count(DISTINCT o.item_id) FILTER (WHERE o.date_to >= p.activation_date) AS BIGINT) AS online_items,
       CAST(count(o.item_id) FILTER (WHERE o.date_to < p.activation_date) AS BIGINT) AS ended_spells,
       avg(o.date_to - o.date_from) FILTER (WHERE o.date_to < p.activation_date) AS mean_days_online,
       CAST(p.activation_date - max(o.date_from) AS INTEGER) AS days_since_last_start
FROM placed p LEFT JOIN owned o ON o.user_id = p.user_id AND o.date_from < p.activation_date
GROUP BY p.split, p.item_id, p.activation_date
"""

LISTINGS_ONLINE_PER_DAY_SQL = f"""
WITH {_SPELLS_CTE},
c AS (SELECT item_id, min(category_name) AS category_name FROM (
        SELECT item_id, category_name FROM listings_train UNION ALL SELECT item_id, category_name FROM listings_test
        UNION ALL SELECT item_id, category_name FROM active_train UNION ALL SELECT item_id, category_name FROM active_test) GROUP BY item_id),
d AS (SELECT item_id, date_from, date_to, CAST(unnest(generate_series(date_from, date_to, INTERVAL 1 DAY)) AS DATE) AS day FROM spells)
SELECT d.day, c.category_name, CAST(count(DISTINCT d.item_id) AS BIGINT) AS online,
       CAST(count(DISTINCT d.item_id) FILTER (WHERE d.date_from = d.day) AS BIGINT) AS started,
       CAST(count(DISTINCT d.item_id) FILTER (WHERE d.date_to = d.day) AS BIGINT) AS ended
FROM d LEFT JOIN c ON d.item_id = c.item_id GROUP BY d.day, c.category_name
"""

PRICE_AMONG_RIVALS_SQL = f"""
WITH {_PLACED_CTE}, {_SPELLS_CTE},
active AS (SELECT item_id, user_id, category_name, region, price FROM active_train
           UNION ALL SELECT item_id, user_id, category_name, region, price FROM active_test),
r AS (SELECT p.split, p.item_id, p.price, a.item_id AS rival, min(a.price) AS rival_price
      FROM placed p JOIN active a ON a.category_name = p.category_name AND a.region = p.region
                                 AND a.user_id <> p.user_id AND a.item_id <> p.item_id
      WHERE EXISTS (SELECT 1 FROM spells s WHERE s.item_id = a.item_id AND p.activation_date BETWEEN s.date_from AND s.date_to)
      GROUP BY p.split, p.item_id, p.price, a.item_id)
SELECT p.split, p.item_id, CAST(count(r.rival) AS BIGINT) AS rivals, CAST(count(r.rival_price) AS BIGINT) AS priced_rivals,
       CASE WHEN p.price IS NOT NULL THEN CAST(count(r.rival) FILTER (WHERE r.rival_price < p.price) AS BIGINT) END AS cheaper_rivals,
       quantile_cont(r.rival_price, 0.5) AS median_rival_price
FROM placed p LEFT JOIN r ON r.split = p.split AND r.item_id = p.item_id GROUP BY p.split, p.item_id, p.price
"""
