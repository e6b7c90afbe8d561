"""Helpers shared by the jobs: loading named tables and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealcast.functions.dates import HOLIDAYS_2017
from dealcast.sources.tables import LISTING_TABLES, PERIOD_TABLES, read_table


def load(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def listing_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four listing tables in owner precedence order."""
    return load(spark, tables_dir, *LISTING_TABLES)


def period_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load(spark, tables_dir, *PERIOD_TABLES)


def sql_calendar_parts(expr: str, prefix: str) -> str:
    """DuckDB expressions for the holiday flag, weekday (Monday 0) and day of year."""
    days = ", ".join(f"DATE '{d}'" for d in HOLIDAYS_2017)
    return (
        f"CAST(CASE WHEN {expr} IN ({days}) THEN 1 ELSE 0 END AS INTEGER) AS {prefix}_isholiday, "
        f"CAST(isodow({expr}) - 1 AS INTEGER) AS {prefix}_wday, "
        f"CAST(dayofyear({expr}) AS INTEGER) AS {prefix}_yday"
    )


def sql_is_holiday(expr: str) -> str:
    days = ", ".join(f"DATE '{d}'" for d in HOLIDAYS_2017)
    return f"(CASE WHEN {expr} IN ({days}) THEN 1 ELSE 0 END)"
