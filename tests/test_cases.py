"""Hand-worked cases on small inputs built here, and semantic decisions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dealcast.functions.numeric import clip
from dealcast.operators import ordering, owners, periods, profile

D = dt.date.fromisoformat


def test_user_period_features_worked_case(spark):
    spells = spark.createDataFrame(
        [
            ("A", D("2017-03-07"), D("2017-03-08"), D("2017-03-10")),
            ("A", None, D("2017-03-15"), D("2017-03-20")),
            ("B", D("2017-03-20"), D("2017-03-22"), D("2017-03-22")),
            ("C", D("2017-04-30"), D("2017-05-01"), D("2017-05-09")),
            ("D", D("2017-03-07"), D("2017-03-07"), D("2017-03-08")),
        ],
        "item_id string, activation_date date, date_from date, date_to date",
    )
    listings = spark.createDataFrame(
        [("A", "u1"), ("B", "u1"), ("C", "u2"), ("E", "u3")], "item_id string, user_id string"
    )
    valid, bad = periods.prepare_spells(spells)
    assert bad.count() == 0
    own = owners.item_owner_map({"listings_train": listings})
    got = {r["user_id"]: r for r in periods.user_means(periods.item_rollup(valid), own).collect()}
    assert set(got) == {"u1", "u2"}
    u1, u2 = got["u1"], got["u2"]
    assert (u1.nitems, u1.days_online, u1.days_to_publish, u1.nlisted) == (2, 1.0, 1.5, 1.5)
    assert (u1.sum_days_online, u1.mean_days_online, u1.last_days_online) == (3.5, 1.75, 2.5)
    assert (u1.median_date_to_wday, u1.median_date_to_yday, u1.start_date_isholiday) == (2.0, 77.5, 0.5)
    assert (u2.nitems, u2.days_online, u2.days_to_publish, u2.nlisted, u2.sum_days_online) == (1, 8.0, 1.0, 1.0, 8.0)
    assert (u2.median_date_to_wday, u2.median_date_to_yday, u2.start_date_isholiday) == (1.0, 129.0, 1.0)


def test_days_online_across_new_year(spark):
    s = spark.createDataFrame([("X", D("2016-12-30"), D("2016-12-30"), D("2017-01-02"))],
                              "item_id string, activation_date date, date_from date, date_to date")
    r = periods.item_rollup(s).first()
    assert r.days_online == 3 and r.date_to_isholiday == 1


def test_date_order_quarantine_names_rules(spark):
    s = spark.createDataFrame(
        [("X", D("2017-01-05"), D("2017-01-04"), D("2017-01-03")), ("Y", None, D("2017-01-04"), D("2017-01-05"))],
        "item_id string, activation_date date, date_from date, date_to date",
    )
    bad = periods.failing_rows(periods.fill_activation_date(s))
    assert sorted((r.item_id, r.rule) for r in bad.collect()) == [
        ("X", "date_from_ge_activation_date"), ("X", "date_to_ge_date_from")]
    counts = {r.rule: r.rows_failing for r in periods.constraint_counts({"t": s}).collect()}
    # Without filling, a null activation date fails its rule.
    assert counts == {"date_to_ge_date_from": 1, "date_from_ge_activation_date": 2}


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-0.2,), (0.4,), (1.3,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x")).collect()] == [0.0, 0.4, 1.0, None]


def test_group_zscore(spark):
    from dealcast.operators.prices import apply_price_stats, category_price_stats

    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", None), ("b", 5.0)],
                               "category_name string, price double")
    out = apply_price_stats(df, category_price_stats(df)).orderBy("category_name", "price").collect()
    assert [r.norm_price for r in out] == [None, -1.0, 0.0, 1.0, None]
    assert [r.norm_price_log_filled for r in out][0] == 0.0 and out[-1].norm_price_log_filled == 0.0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)], "g string, x double")
    r = profile.box_stats(df, "g", "x").first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
    assert r.whisker_high == 3.0 and r.outliers == 1


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    assert [r.listings for r in profile.histogram(spark, df, "x", 2).orderBy("bin").collect()] == [2, 3]


def test_quantile_bins_right_closed(spark):
    df = spark.createDataFrame([(float(v), 0.0) for v in (1, 2, 3, 4, 5)], "v double, y double")
    out = profile.quantile_bin_profile(df, "v", "y", 2).orderBy("bin").collect()
    assert [(r.bin, r.n) for r in out] == [(0, 3), (1, 2)]


def test_time_series_folds(spark):
    df = spark.createDataFrame([(f"i{k:02d}", D("2017-01-01") + dt.timedelta(days=k)) for k in range(11)],
                               "item_id string, activation_date date")
    pos = ordering.with_positions(df, "activation_date", "item_id")
    folds = ordering.fold_roles(pos, 11, 4).filter(F.col("role") == "test")
    got = sorted((r.fold, r.position) for r in folds.collect())
    assert got == [(0, 3), (0, 4), (1, 5), (1, 6), (2, 7), (2, 8), (3, 9), (3, 10)]


def test_positions_split_a_heavy_date(spark):
    rows = [(f"{k:04x}", D("2017-02-01")) for k in range(300)] + [("zz", None), ("aa", D("2017-01-01"))]
    df = spark.createDataFrame(rows, "item_id string, activation_date date").repartition(7)
    pos = dict((r.item_id, r.position) for r in ordering.with_positions(df, "activation_date", "item_id").collect())
    assert pos["aa"] == 0 and pos["zz"] == 301 and sorted(pos.values()) == list(range(302))
    assert pos["0000"] == 1 and pos["012b"] == 300


def test_schema_mismatch_is_rejected(spark, tmp_path):
    from dealcast.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([("a", 1)], "item_id string, model int").write.parquet(str(tmp_path / "base_predictions.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "base_predictions")


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from dealcast.operators.quantiles import exact_quantiles

    rng = np.random.RandomState(0)
    rows = [(int(g), float(v)) for g, v in zip(rng.randint(0, 3, 3000), np.round(rng.exponential(size=3000), 2))]
    rows += [(3, 5.0), (4, 1.0), (4, 2.0)]
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.33]
    got = {(r.g, r.q): r.value for r in exact_quantiles(spark.createDataFrame(rows, "g int, x double"), ["g"], "x", probs).collect()}
    for g in range(5):
        xs = np.array([v for gg, v in rows if gg == g])
        for q in probs:
            assert math.isclose(got[(g, q)], float(np.quantile(xs, q)), abs_tol=1e-9)


def test_parse_date_strict_and_lenient(spark):
    from dealcast.functions.dates import parse_date

    df = spark.createDataFrame([("2017-03-08",), ("bad",)], "s string")
    assert [r[0] for r in df.select(parse_date("s", lenient=True)).collect()] == [D("2017-03-08"), None]
    with pytest.raises(Exception):
        df.select(parse_date("s")).collect()


def test_assert_date_order_raises(spark):
    s = spark.createDataFrame([("X", D("2017-01-05"), D("2017-01-04"), D("2017-01-06"))],
                              "item_id string, activation_date date, date_from date, date_to date")
    with pytest.raises(periods.ConstraintViolation):
        periods.assert_date_order({"t": s})
    ok = spark.createDataFrame([("X", D("2017-01-01"), D("2017-01-04"), D("2017-01-06"))],
                               "item_id string, activation_date date, date_from date, date_to date")
    assert periods.assert_date_order({"t": ok}).count() == 2


def test_spread_partitions_follow_the_rows(spark):
    from dealcast.operators.learn import spread

    for rows, parts in ((100, 1), (10_000, 5)):
        for before in (1, 9):
            df = spark.range(rows).withColumnRenamed("id", "item_id").repartition(before)
            assert spread(df).rdd.getNumPartitions() == parts
            assert spread(df).count() == rows
