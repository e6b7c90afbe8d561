"""Jobs over the market's timeline against brute force SQL, on small tables made up for the tests."""

import datetime
import random

import pytest

from dealcast.plans import market
from dealcast.sources.tables import LISTING_TABLES, SCHEMAS
from tests.oracle import assert_same

DAY = datetime.date(2017, 1, 1)
JOBS = ["owner_history_at_listing", "listings_online_per_day", "price_among_rivals"]


def _write(spark, folder, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    values = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(values, schema).coalesce(1).toPandas().to_parquet(folder / f"{name}.parquet", schema=_arrow(schema))


def _arrow(schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _tables(spark, folder, seed: int, later: bool = False, repeat: bool = False):
    """Few places, sellers, days and prices, so that items are shared by sellers, prices tie and spells overlap."""
    rng = random.Random(seed)

    def day(n=40): return DAY + datetime.timedelta(rng.randrange(n))

    def listing(i):
        return {"item_id": f"i{i}", "user_id": f"u{rng.choice([0, 0, 0, 1, 2, 3, 4])}", "region": rng.choice("ab"), "city": "c",
                "parent_category_name": "p", "category_name": rng.choice(["x", "x", "y", None]), "title": "t",
                "price": rng.choice([None, 1.0, 2.0, 2.0, 3.0, 5.0, 8.0]), "activation_date": day(), "deal_probability": 0.5}

    tables = {name: [listing(i) for i in ids] for name, ids in
              {"listings_train": range(80), "listings_test": range(60, 120), "active_train": [rng.randrange(200) for _ in range(260)],
               "active_test": [rng.randrange(200) for _ in range(120)]}.items()}
    for name in ("periods_train", "periods_test"):
        tables[name] = []
        for _ in range(300):
            start = day()
            tables[name].append({"item_id": f"i{rng.randrange(210)}", "date_from": start, "date_to": start + datetime.timedelta(rng.choice([-1, 0, 0, 1, 3, 9]))})
    if later:
        end = DAY + datetime.timedelta(40)
        tables["periods_test"] += [{"item_id": f"i{i}", "date_from": end, "date_to": end} for i in range(200)]
    if repeat:
        for name in ("active_train", "active_test", "periods_train", "periods_test"):
            tables[name] += tables[name][:50]
    for name, rows in tables.items():
        _write(spark, folder, name, rows)
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, tmp_path, job, seed):
    folder = _tables(spark, tmp_path, seed)
    assert_same(getattr(market, job)(spark, folder), getattr(market, f"{job.upper()}_SQL"), folder)


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_owner_history_never_looks_ahead(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    before = _sorted(market.owner_history_at_listing(spark, _tables(spark, tmp_path / "a", 3)))
    assert before == _sorted(market.owner_history_at_listing(spark, _tables(spark, tmp_path / "b", 3, later=True)))


def test_repeated_rows_change_no_rival(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    before = _sorted(market.price_among_rivals(spark, _tables(spark, tmp_path / "a", 4)))
    assert before == _sorted(market.price_among_rivals(spark, _tables(spark, tmp_path / "b", 4, repeat=True)))


def test_items_meet_only_the_days_on_which_listings_are_placed(spark):
    """An item that is online for years takes one row for each place that is asked for."""
    later = DAY + datetime.timedelta(3000)
    offers = spark.createDataFrame([("a", 1.0, DAY, later), ("b", 2.0, DAY, DAY)], "area string, lowest double, date_from date, date_to date")
    places = spark.createDataFrame([("a", DAY, 1), ("a", later, 2), ("a", later + datetime.timedelta(1), 3), ("b", later, 4)], "area string, day date, place long")
    online = market._online_at(offers, places, ["area"])
    assert sorted((r.area, r.place) for r in online.collect()) == [("a", 1), ("a", 2)]


def test_empty_tables(spark, tmp_path):
    for name in (*LISTING_TABLES, "periods_train", "periods_test"):
        _write(spark, tmp_path, name, [])
    for job in JOBS:
        assert getattr(market, job)(spark, str(tmp_path)).count() == 0
