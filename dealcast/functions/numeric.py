"""Numeric column helpers that keep null semantics explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_price(c: Column | str) -> Column:
    """ln(price + 1); null stays null."""
    return F.log1p(_c(c))


def clip(c: Column | str, lo: float | None = 0.0, hi: float | None = 1.0) -> Column:
    """Clamp into [lo, hi]; a bound of None is open. Null stays null
    (``greatest``/``least`` would replace a null by the bound)."""
    c = _c(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out.cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(c: Column | str) -> Column:
    return F.bround(_c(c)).cast("int")
