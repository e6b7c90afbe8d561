"""dealcast: Spark-native demand analytics for marketplace listings.

The library profiles and cleans listing tables, rolls the spells during which
listings were online up into per-item and per-user features, normalises prices
within categories, builds calendar and text features, and trains, searches,
scores and blends MLlib models. Every job is a DataFrame plan, so Catalyst and
adaptive execution choose the physical strategy.

Layout:

* ``sources``   declared schemas, table readers, CSV and Parquet sinks
* ``functions`` column expressions: calendar parts, clipping, token rules
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     jobs of ``(spark, tables_dir)`` that read tables and compose operators
* ``streaming`` the incrementally maintained user feature table
"""

__version__ = "0.1.0"
