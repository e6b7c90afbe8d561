"""Spells online: validation, per-item rollup and per-user means.

A spell is one row ``(item_id, activation_date, date_from, date_to)``. Items
have a few spells each, so the per-item rollup is one hash aggregate on
``item_id``; first and last spells come from ``min``/``max`` of an ordering
struct inside the same aggregate, never from row order. Per-user means are a
second aggregate with partial (map-side) aggregation, so an owner holding a
large share of items does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.functions.dates import HOLIDAYS_2017, calendar_parts, day_of_year, is_holiday, weekday

SPELL_COLUMNS = ["item_id", "activation_date", "date_from", "date_to"]

# The two date-order rules every spell must satisfy, as (later, earlier) columns.
DATE_ORDER_RULES = {
    "date_to_ge_date_from": ("date_to", "date_from"),
    "date_from_ge_activation_date": ("date_from", "activation_date"),
}


def _holds(rule: tuple[str, str]):
    """The rule as a boolean column; a null date makes it false."""
    later, earlier = rule
    return F.coalesce(F.col(later) >= F.col(earlier), F.lit(False))

ROLLUP_COLUMNS = [
    "nlisted", "sum_days_online", "mean_days_online", "last_days_online",
    "sum_days_to_publish", "mean_days_to_publish",
    "median_date_to_isholiday", "median_date_to_wday", "median_date_to_yday",
    "start_date_isholiday", "start_date_wday", "start_date_yday",
    "end_date_isholiday", "end_date_wday", "end_date_yday",
]
FIRST_SPELL_COLUMNS = [
    "days_to_publish", "days_online",
    "activation_date_isholiday", "activation_date_wday", "activation_date_yday",
    "date_from_isholiday", "date_from_wday", "date_from_yday",
    "date_to_isholiday", "date_to_wday", "date_to_yday",
]
ITEM_FEATURE_COLUMNS = ROLLUP_COLUMNS + FIRST_SPELL_COLUMNS
# Column order of the per-user table: first-spell parts, then the rollup.
USER_FEATURE_COLUMNS = ["nitems"] + FIRST_SPELL_COLUMNS + ROLLUP_COLUMNS


def union_tables(frames: dict[str, DataFrame], tag: str | None = None) -> DataFrame:
    """Bag union by column name; with ``tag``, a column naming each row's table."""
    parts = [df.withColumn(tag, F.lit(name)) if tag else df for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def fill_activation_date(spells: DataFrame) -> DataFrame:
    """A missing activation date takes the spell's first day online."""
    return spells.withColumn("activation_date", F.coalesce("activation_date", "date_from"))


def rule_checks(spells: DataFrame, rules: dict = DATE_ORDER_RULES) -> DataFrame:
    """Add one boolean column per rule; a null date makes its rule fail."""
    return spells.select("*", *[_holds(rule).alias(name) for name, rule in rules.items()])


def constraint_counts(frames: dict[str, DataFrame], rules: dict = DATE_ORDER_RULES) -> DataFrame:
    """Rows checked and rows failing, per table and rule, in one pass per table."""
    out = []
    for name, df in frames.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("rows_checked"),
            *[F.count_if(~_holds(r)).alias(name) for name, r in rules.items()],
        )
        stack = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
        out.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "rows_checked",
                F.expr(f"stack({len(rules)}, {stack}) as (rule, rows_failing)"),
            )
        )
    res = reduce(DataFrame.unionByName, out)
    return res.select("table_name", "rule", "rows_checked", F.col("rows_failing").cast("bigint"))


class ConstraintViolation(ValueError):
    """Rows break a date-order rule and the caller asked to fail."""


def assert_date_order(frames: dict[str, DataFrame], rules: dict = DATE_ORDER_RULES) -> DataFrame:
    """The per-table, per-rule counts; raise if any row fails a rule."""
    counts = constraint_counts(frames, rules)
    bad = [(r["table_name"], r["rule"], r["rows_failing"]) for r in counts.filter(F.col("rows_failing") > 0).collect()]
    if bad:
        raise ConstraintViolation(f"rows break date order: {bad}")
    return counts


def failing_rows(spells: DataFrame, rules: dict = DATE_ORDER_RULES) -> DataFrame:
    """Each row that breaks a rule, once per rule it breaks, with the rule name."""
    checked = rule_checks(spells, rules)
    base = [c for c in spells.columns]
    parts = [checked.filter(~F.col(name)).select(*base, F.lit(name).alias("rule")) for name in rules]
    return reduce(DataFrame.unionByName, parts)


def passing_rows(spells: DataFrame, rules: dict = DATE_ORDER_RULES) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [_holds(r) for r in rules.values()])
    return spells.filter(cond)


def prepare_spells(periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact repeats count once; a null activation date takes ``date_from``.
    Returns (valid spells, quarantined rows with the rule they break).

    Repeats are removed by a ``distinct`` on all four columns, whose map-side
    partial aggregation collapses copies before anything is shuffled; the
    per-item rollup then shuffles by ``item_id`` again. Partitioning by item
    first would save that second shuffle but send every copy of a heavily
    repeated row to one task."""
    filled = fill_activation_date(periods.select(*SPELL_COLUMNS).distinct())
    return passing_rows(filled), failing_rows(filled)


def item_rollup(spells: DataFrame, calendar: Iterable[str] = HOLIDAYS_2017) -> DataFrame:
    """One row per item from its valid spells.

    Spells are ordered by (date_from, date_to, activation_date); the first and
    last spells are the min and max of that ordering struct.
    """
    cal = tuple(calendar)
    s = spells.select(
        "item_id",
        "activation_date",
        "date_from",
        "date_to",
        F.datediff("date_from", "activation_date").alias("dtp"),
        F.datediff("date_to", "date_from").alias("dol"),
        is_holiday("date_to", cal).alias("to_h"),
        weekday("date_to").alias("to_w"),
        day_of_year("date_to").alias("to_y"),
    )
    order = ["date_from", "date_to", "activation_date"]
    agg = s.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("nlisted"),
        F.sum("dol").alias("sum_days_online"),
        F.avg("dol").alias("mean_days_online"),
        F.max(F.struct(*order, "dol")).alias("last"),
        F.sum("dtp").alias("sum_days_to_publish"),
        F.avg("dtp").alias("mean_days_to_publish"),
        F.median("to_h").alias("median_date_to_isholiday"),
        F.median("to_w").alias("median_date_to_wday"),
        F.median("to_y").alias("median_date_to_yday"),
        F.min("date_from").alias("start_date"),
        F.max("date_to").alias("end_date"),
        F.min(F.struct(*order, "dtp", "dol")).alias("first"),
    )
    return agg.select(
        "item_id",
        "nlisted",
        F.col("sum_days_online").cast("bigint").alias("sum_days_online"),
        "mean_days_online",
        F.col("last.dol").alias("last_days_online"),
        F.col("sum_days_to_publish").cast("bigint").alias("sum_days_to_publish"),
        "mean_days_to_publish",
        "median_date_to_isholiday",
        "median_date_to_wday",
        "median_date_to_yday",
        *calendar_parts(F.col("start_date"), "start_date", cal),
        *calendar_parts(F.col("end_date"), "end_date", cal),
        F.col("first.dtp").alias("days_to_publish"),
        F.col("first.dol").alias("days_online"),
        *calendar_parts(F.col("first.activation_date"), "activation_date", cal),
        *calendar_parts(F.col("first.date_from"), "date_from", cal),
        *calendar_parts(F.col("first.date_to"), "date_to", cal),
    )


def user_means(items: DataFrame, owners: DataFrame) -> DataFrame:
    """Per user, ``nitems`` and the mean over their items of every item column.

    Items without an owner drop out (inner join). Both sides are keyed by
    ``item_id``, so the join reuses their aggregate partitioning.
    """
    joined = items.join(owners.select("item_id", "user_id"), "item_id", "inner")
    return means_by_user(joined)


def means_by_user(owned_items: DataFrame) -> DataFrame:
    """``nitems`` and the mean of every item column per ``user_id`` of item
    rows that already carry their owner."""
    return owned_items.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("nitems"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in USER_FEATURE_COLUMNS[1:]],
    )


def repeated_rows(frames: dict[str, DataFrame], columns: list[str] = SPELL_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice in their table, with their copies.
    Grouping treats a null as equal to a null."""
    tagged = union_tables({k: v.select(*columns) for k, v in frames.items()}, tag="table_name")
    return (
        tagged.groupBy("table_name", *columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def relisted_rows(frames: dict[str, DataFrame], key: str = "item_id", min_rows: int = 2) -> DataFrame:
    """All rows of items with ``min_rows`` or more rows in their table.

    Counts come from an aggregate joined back on the key (a semi-join with a
    count), not from a window: a window would sort every row of a heavy item
    in one task.
    """
    tagged = union_tables(frames, tag="table_name")
    counts = (
        tagged.groupBy("table_name", key)
        .agg(F.count(F.lit(1)).alias("item_rows"))
        .filter(F.col("item_rows") >= min_rows)
    )
    return tagged.join(counts, ["table_name", key], "inner")
