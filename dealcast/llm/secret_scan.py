r"""Credentials in texts, told apart from copied examples by who holds them.

Each text is scanned for assignments of passwords and tokens, access key ids and long hexadecimal
strings. A fourth kind, long strings of mixed letters and digits, is too common in harmless texts to report
by its looks alone. So the hashes of all candidates are counted over the corpus by distinct
repositories and owners: a value that many owners hold is a copied example or a test key, and
one that few hold is specific to them and may be live. Mixed strings are reported only if they are specific.

Repositories are named ``owner/name``; a name without a slash is its own owner. Only hashes and positions
are shuffled, never texts, and each hash is reduced to one row per owner and repository before it is counted.

Positions are code points, ends exclusive. Defined cases: a null text counts as empty; a null repository
counts as one more repository; repeated rows are reported each and count once; an empty table
gives an empty result; other columns are neither read nor returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.columns import text_or_empty
from dealcast.sources.tables import table_path

#: (kind, pattern, group that holds the value, least characters of the value). Matches that are too short are
#: consumed, so the next one starts behind them.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
MIXED = ("mixed", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0, 20)
SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """Matches with their positions: what lies between two matches gives the distance to the next."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far["spans"], span).alias("spans"))

    matched = F.filter(parts, lambda part: part["whole"].isNotNull())  # the last gap has no match behind it
    found = F.filter(F.aggregate(matched, begin, step)["spans"], lambda s: F.char_length(s["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans in order, comma-joined."""
    names = F.array(*(F.lit(kind) for kind, *_ in [*KINDS, MIXED]))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def candidates(docs: DataFrame, key: str, text: str, repository: str) -> DataFrame:
    """One row per document: ``base`` spans and those of ``mixed`` strings outside them."""
    t = text_or_empty(text)
    base = F.concat(*(_spans(t, i, pattern, group, least) for i, (_, pattern, group, least) in enumerate(KINDS)))
    rows = docs.select(F.col(key).alias("doc_id"), F.col(repository).cast("string").alias("repository"),
                       base.alias("base"), _spans(t, len(KINDS), *MIXED[1:]).alias("mixed"))
    alone = F.filter("mixed", lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]")
                     & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return rows.select("doc_id", "repository", "base", F.when(F.size("mixed") > 0, alone).otherwise(F.col("mixed")).alias("mixed"))


def ownership(spans: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each hash; reads ``hash`` and ``repository``."""
    repository = F.coalesce("repository", F.lit(""))
    held = spans.select("hash", repository.alias("repository"), F.substring_index(repository, "/", 1).alias("owner")).distinct()
    by_owner = held.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))


def with_ownership(spans: DataFrame) -> DataFrame:
    """Spans with the counts of their hash.

    The counts are dealt out evenly and stored first: joined to such a table, the spans of a very common hash can be
    split over several tasks, which Spark can't do beside an aggregate that is partitioned by the hash.
    """
    return spans.join(ownership(spans).hint("rebalance").checkpoint(), "hash")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "source", max_owners: int = 2) -> DataFrame:
    """One row per document: base spans, all reported spans, and how many are specific or copied."""
    rows = candidates(docs, key, text, repository).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    spans = rows.select("row", "repository", F.explode(F.concat("base", "mixed")).alias("span")).withColumn("hash", F.sha2("span.value", 256))
    judged = with_ownership(spans).withColumn("specific", F.col("n_owners") <= max_owners)
    reported = (F.col("span.kind") < len(KINDS)) | F.col("specific")
    by_row = judged.filter(reported).groupBy("row").agg(
        F.collect_list("span").alias("reported"), F.count_if("specific").alias("n_specific"), F.count_if(~F.col("specific")).alias("n_copied"))
    return rows.join(by_row, "row", "left").select(
        "doc_id", "base", F.coalesce("reported", "base").alias("reported"),
        F.coalesce("n_specific", F.lit(0)).alias("n_specific"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every row of ``documents``, with the source as repository."""
    rows = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, (kind, *_) in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                       _listed(F.col("reported")).alias("spans"), "n_specific", "n_copied")
