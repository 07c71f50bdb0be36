"""Text quality rules with a ledger of failures.

Every rule is evaluated once.  The ledger keeps a document's measurements and
one bit for each rule that it fails.  A policy is a set of rules under a
version; applying one, or asking what a rule changes, needs only the bits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


class Rule(NamedTuple):
    """Fails where the condition (SQL over the measurements) holds."""
    name: str
    fails: str


# A rule's bit is its place here; append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)
BASE_RULES = ("few_words", "repeated_passages")
# Rules that each policy version enforces.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "many_symbols", "repeated_lines", "odd_word_length"),
}
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def rule_mask(names) -> int:
    """Bits of the named rules."""
    places = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once, from window hashes."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(rows: Column) -> Column:
        twice = F.filter(rows, lambda x, i: (F.get(rows, i - 1)["h"] == x["h"]) | (F.get(rows, i + 1)["h"] == x["h"]))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
            lambda s: s["n"])

    # A one-element array names the sorted windows, so that they are sorted once.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.transform(F.array(placed), covered)[0])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Adds the measurements and ``failures``, the bits of the failed rules.

    Words are what white space separates.  Null texts count as empty, which
    have no words.  Columns of these names are replaced; all rows stay.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0
    docs = docs.drop(*MEASUREMENTS, "failures")
    columns = docs.columns
    split = docs.select("*", F.array_remove(F.split(text, WHITE), "").alias("_words"),
                        F.filter(F.split(text, "\n"), has_word).alias("_lines"))
    hashed = split.select(
        *columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).alias("_windows"))
    measured = hashed.select(*columns, *MEASUREMENTS[:-1],
                             _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def breaks(names) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(names))) != 0


def rule_ablations(ledger: DataFrame, version: int = 2) -> DataFrame:
    """What each rule of a policy changes: documents that fail it, and those
    that only it rejects.  One row a rule, from counts by failure bits."""
    enforced = F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[version])))
    counts = ledger.groupBy(enforced.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
                                for name in POLICIES[version]])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (counts.select("bits", "n", rules).select("bits", "n", "r.*").groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone")))


def passing(docs: DataFrame, version: int = 2) -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    ledger = quality_ledger(docs.select(F.struct("*").alias("_row"), "text"))
    # The optimiser would copy the measurements into the filter and evaluate them
    # for every window; it never moves a filter below a column like this one.
    placed = ledger.withColumn("_part", F.spark_partition_id())
    return placed.where(~breaks(POLICIES[version]) & (F.col("_part") >= 0)).select("_row.*")


def document_quality(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Measurements of every document and the verdict of the current policy."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         breaks(BASE_RULES).alias("base_failed"), (~breaks(POLICIES[version])).alias("kept"),
                         "n_lines", "failures")
