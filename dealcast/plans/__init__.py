"""Jobs that read the listing tables from a folder and compose operators.

Every job is a function ``job(spark, tables_dir, **params) -> DataFrame``.
"""
