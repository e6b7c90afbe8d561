"""Quality rules as a ledger: every rule is evaluated once and its outcome kept as one bit.

``ledger`` measures each text once and stores the measurements and a bit mask of the
rules that it fails. What happens to a failing document is a separate, versioned policy: a
policy is a mask of the rules that count, so judging a corpus by another policy, or finding out
what a rule costs (``ablation``), reads the ledger and never the texts.

Everything is DataFrame expressions over single rows. The only shuffle is that of ``ablation``,
which sums documents per distinct mask first.

Defined cases: a null text counts as empty; an empty text has no words and fails ``too_short``;
a text with fewer than five words has no five-word window; repeated rows are judged one by one;
an empty table gives an empty ledger; other columns of the input, whatever their names, are
neither read nor returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.columns import BLANKS, let, text_or_empty, words
from dealcast.sources.tables import table_path

WINDOW = 5

#: (name, condition under which a text fails), in bit order. New rules go to the end, so that
#: masks of stored ledgers keep their meaning.
RULES: list[tuple[str, str]] = [
    ("too_short", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("exclamations", "5 * n_exclamations > n_words"),
    ("short_words", "word_chars < 2 * n_words"),
]


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document under this version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        known = [name for name, _ in RULES]
        return sum(1 << known.index(name) for name in self.rules)


BASE = Policy("base", ("too_short", "repeated_windows"))
STRICT = Policy("strict", tuple(name for name, _ in RULES))


def _covered(starts: Column) -> Column:
    """Words under windows that begin at the given ascending positions."""
    steps = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_window_words(w: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text.

    Windows are compared by 64-bit hash. Their positions are only sorted in texts that
    repeat one, which an unordered distinct finds out first. ``w`` is read many times: pass the
    variable of a ``let``.
    """

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return let(ordered, lambda o: let(F.sort_array(F.transform(
            F.filter(o, lambda x, i: F.get(o, i - 1)["h"].eqNullSafe(x["h"]) | F.get(o, i + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["k"])), _covered))

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(w[i + j] for j in range(WINDOW))))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(0))

    return F.when(F.size(w) > WINDOW, counted(w)).otherwise(0)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its measurements and ``failed_rules``."""
    t = text_or_empty(text)
    in_words = let(words(t), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    in_lines = let(F.filter(F.split(t, "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]")), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")))
    measured = docs.select(
        F.col(key).alias("doc_id"), in_words.alias("in_words"), in_lines.alias("in_lines"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(t, F.lit("!")).cast("long").alias("n_exclamations"),
    ).select("doc_id", "in_words.*", "in_lines.*", "n_symbols", "n_exclamations")
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0).cast("long") for bit, (_, fails) in enumerate(RULES)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed_rules", mask)


def rejected(policy: Policy) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each rule does in each policy: one row per version and rule.

    ``n_failed`` documents fail the rule; ``n_only`` of them fail no other rule of the policy,
    so they would come back without it. Reads one row per distinct mask.
    """
    masks = rows.groupBy("failed_rules").agg(F.count("*").alias("n"))
    known = [name for name, _ in RULES]
    cases = F.explode(F.array(*(
        F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
                 F.lit(1 << known.index(rule)).cast("long").alias("bit"), F.lit(p.mask).cast("long").alias("mask"))
        for p in policies for rule in p.rules)))
    hit = F.col("failed_rules").bitwiseAND(F.col("c.mask"))
    return (masks.select("failed_rules", "n", cases.alias("c")).groupBy("c.version", "c.rule").agg(
        F.sum(F.when(hit.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(hit == F.col("c.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_good(docs: DataFrame, policy: Policy = STRICT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    packed = docs.select(F.struct(F.col(key), F.struct("*").alias("row")).alias("doc_id"), F.col(text).alias("text"))
    return ledger(packed).filter(~rejected(policy)).select("doc_id.row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger of ``documents`` and the verdict of the strict policy."""
    rows = ledger(spark.read.parquet(table_path(tables_dir, "documents")))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected(BASE).alias("base_failed"), (~rejected(STRICT)).alias("kept"), "failed_rules", "n_lines", "n_exclamations")
