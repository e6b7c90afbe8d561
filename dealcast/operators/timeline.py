"""Spells as events in time: merged spans, and totals that hold on a day.

Nothing is listed day by day or pair by pair. What changes on a day is summed per key and day first, so that a
key with a large share of all rows has at most one row a day when its running totals are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(spells: DataFrame, key: str, start: str = "date_from", end: str = "date_to") -> DataFrame:
    """The days covered by each key's spells as spans that neither overlap nor touch: ``key``, ``start``, ``end``, both
    inclusive. Spells that end before they start cover nothing."""
    longest = spells.filter(F.col(start) <= F.col(end)).groupBy(key, start).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(key).orderBy(start)
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col(start) > F.date_add(reach, 1), F.lit(True))
    numbered = longest.withColumn("_apart", apart.cast("int")).withColumn("_span", F.sum("_apart").over(in_order))
    return numbered.groupBy(key, "_span").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_span")


def running(value: Column, key: str | list[str], day: str = "day") -> Column:
    """The aggregate ``value`` over a key's rows up to and including each day."""
    return value.over(Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0))


def next_day(key: str | list[str], day: str = "day") -> Column:
    """The day of a key's following row."""
    return F.lead(day).over(Window.partitionBy(key).orderBy(day))
