"""Declared schemas of the listing, period and model tables, and a strict reader.

Readers never infer types: a file whose columns or types differ from the
declared schema is rejected before any job runs on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_DATE = T.DateType()


def _fields(*pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


LISTING_FIELDS = _fields(
    ("item_id", _S),
    ("user_id", _S),
    ("region", _S),
    ("city", _S),
    ("parent_category_name", _S),
    ("category_name", _S),
    ("param_1", _S),
    ("param_2", _S),
    ("param_3", _S),
    ("title", _S),
    ("description", _S),
    ("price", _D),
    ("item_seq_number", _I),
    ("activation_date", _DATE),
    ("user_type", _S),
)
IMAGE_FIELDS = _fields(("image", _S), ("image_top_1", _D))
LABEL_FIELDS = _fields(("deal_probability", _D))

SCHEMAS: dict[str, T.StructType] = {
    "listings_train": T.StructType(LISTING_FIELDS + IMAGE_FIELDS + LABEL_FIELDS),
    "listings_test": T.StructType(LISTING_FIELDS + IMAGE_FIELDS),
    "active_train": T.StructType(LISTING_FIELDS),
    "active_test": T.StructType(LISTING_FIELDS),
    "periods_train": T.StructType(
        _fields(("item_id", _S), ("activation_date", _DATE), ("date_from", _DATE), ("date_to", _DATE))
    ),
    "periods_test": T.StructType(
        _fields(("item_id", _S), ("activation_date", _DATE), ("date_from", _DATE), ("date_to", _DATE))
    ),
    "base_predictions": T.StructType(_fields(("item_id", _S), ("model", _S), ("deal_probability", _D))),
    "search_trials": T.StructType(
        _fields(
            ("trial_id", _L),
            ("search_id", _L),
            ("scoring", _S),
            ("family", _S),
            ("candidate", _S),
            ("cv_score", _D),
        )
    ),
    "lexicon": T.StructType(_fields(("form", _S), ("lemma", _S))),
    "glossary": T.StructType(_fields(("source", _S), ("target", _S), ("kind", _S))),
}

# The four listing tables in the precedence order used to pick an item's owner.
LISTING_TABLES = ("listings_train", "active_train", "listings_test", "active_test")
PERIOD_TABLES = ("periods_train", "periods_test")
ALL_LISTING_COLUMNS = [f.name for f in SCHEMAS["listings_train"].fields]


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, label: str) -> DataFrame:
    """Return ``df`` projected to ``expected`` or raise if a column is missing,
    extra, or of another type. Nullability is not compared."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if sorted(got, key=lambda p: p[0]) != sorted(want, key=lambda p: p[0]):
        got_d, want_d = dict(got), dict(want)
        missing = sorted(set(want_d) - set(got_d))
        extra = sorted(set(got_d) - set(want_d))
        wrong = sorted(n for n in set(got_d) & set(want_d) if got_d[n] != want_d[n])
        raise SchemaMismatch(
            f"{label}: schema differs from the declared one "
            f"(missing {missing}, unexpected {extra}, wrong type {wrong})"
        )
    return df.select([f.name for f in expected.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table and verify it against its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], name)
