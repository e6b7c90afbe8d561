"""Who owns which item, and how the item and user sets overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_owner_map(frames: dict[str, DataFrame]) -> DataFrame:
    """One owner per item. ``frames`` is ordered by precedence: an item's source
    is the first table holding it, its owner the smallest ``user_id`` of that
    table's rows of the item.

    A single aggregate on ``item_id`` over a struct ``(precedence, user_id)``;
    partial aggregation collapses repeats before the shuffle.
    """
    parts = [
        df.select("item_id", F.struct(F.lit(rank).alias("p"), "user_id", F.lit(name).alias("source")).alias("o"))
        for rank, (name, df) in enumerate(frames.items())
    ]
    tagged = reduce(DataFrame.unionByName, parts)
    best = tagged.groupBy("item_id").agg(F.min("o").alias("o"))
    return best.select("item_id", F.col("o.user_id").alias("user_id"), F.col("o.source").alias("source"))


def set_overlap(named_keys: dict[str, DataFrame], key: str) -> DataFrame:
    """Sizes of every non-empty region of a Venn diagram of key sets.

    Each set contributes a bit; one aggregate on the key ORs the bits, a second
    counts keys per mask. One output column per set says membership.
    """
    names = list(named_keys)
    parts = [df.select(F.col(key).alias("k"), F.lit(1 << i).alias("bit")) for i, df in enumerate(named_keys.values())]
    tagged = reduce(DataFrame.unionByName, parts).filter(F.col("k").isNotNull())
    masks = tagged.groupBy("k").agg(F.bit_or("bit").alias("mask"))
    counts = masks.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        *[((F.col("mask").bitwiseAND(F.lit(1 << i))) != 0).alias(name) for i, name in enumerate(names)],
        "n",
    )
