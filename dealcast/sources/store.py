"""Where jobs put what they write, and how they write it.

Outputs live under one shared root folder. It is taken, in this order, from
the session setting ``spark.dealcast.output.dir``, from ``spark.checkpoint.dir``
or from the SparkContext checkpoint folder. On a cluster these name shared
storage; the library never falls back to a machine-local folder.

Every write replaces its target (``mode('overwrite')``), so a job rerun after a
stop replaces partial output instead of appending to it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.dealcast.output.dir"


def _checkpoint_base(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        # setCheckpointDir appends a per-application folder; outputs go beside it.
        return posixpath.dirname(sc_dir.rstrip("/"))
    return None


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    base = _checkpoint_base(spark)
    if not base:
        raise RuntimeError(
            "No output folder: set spark.checkpoint.dir (or spark.dealcast.output.dir) "
            "to a folder on storage shared by the cluster"
        )
    return posixpath.join(base, "dealcast")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(
    spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as the named output table (replacing it) and return the
    stored table. Reading it back cuts the lineage for later jobs."""
    path = output_path(spark, name)
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]
