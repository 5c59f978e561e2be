"""Rule-based quality filter with a ledger of every rule's outcome.

Each rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule. A policy is a set of rules under a version name;
applying one to the ledger, or finding out what a policy would keep without
one of its rules, only takes bit operations and needs no text.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.tables import read_input

WORD_GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]"

# Bit of each rule and the condition under which a document fails it. The first
# two are the base rules; the others catch lists of symbols, repeated lines and
# text without proper words.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}
BASE_RULES = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "v1": tuple(RULES)}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _tail(column: str, first: int) -> Column:
    """The array from its ``first`` element (counted from 1) to its end."""
    return F.slice(column, F.lit(first), F.greatest(F.size(column) - (first - 1), F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """``document`` (the row of ``docs``) with word, symbol and repetition measurements of its whole text.

    Null and empty texts measure 0 throughout. Repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\x0b\x0c"))) > 0)
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    cut = docs.select(F.struct("*").alias("document"), text.alias("text"), words.alias("words"), lines.alias("lines"))
    hashed = cut.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", WORD_GAPS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [c for c in hashed.columns if c != "hashes"]
    # Three-word windows by hash: equal ones stand together after sorting.
    windows = F.transform(
        F.slice(F.arrays_zip(_tail("hashes", 1), _tail("hashes", 2), _tail("hashes", 3)), F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")),
    )
    sorted_windows = hashed.select(*kept, F.sort_array(windows).alias("windows"))
    neighbours = F.arrays_zip(
        F.col("windows").alias("here"),
        _tail("windows", 2).alias("next"),
        F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), "windows").alias("previous"),
    )
    repeated = F.transform(
        F.filter(neighbours, lambda w: (w["here"]["h"] == w["next"]["h"]) | (w["here"]["h"] == w["previous"]["h"])),
        lambda w: w["here"]["i"],
    )
    # Sorted by position, each repeated window adds the words that the next one does not cover.
    found = sorted_windows.select(*kept, F.sort_array(repeated).alias("at"))
    covered = F.aggregate(
        F.zip_with("at", _tail("at", 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)).cast("long")),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return found.select(*kept, covered.alias("n_repeat_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(test), 1 << bit).otherwise(0) for bit, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def without_rejected(docs: DataFrame, policy: str) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the policy."""
    # The row number keeps the filter above the measurements. Pushed below them, it would
    # repeat their expressions for every use of every measurement.
    rows = ledger(docs).withColumn("row", F.monotonically_increasing_id())
    return rows.where(passes(policy) & (F.col("row") >= 0)).select("document.*")


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those kept if it were dropped.

    Documents are first counted by their failure bits, of which there are at
    most two to the number of rules.
    """
    mask = rule_mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = counts.select("failed", "n", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measurements of every document, whether it fails the base rules and whether the policy keeps it."""
    rows = ledger(read_input(spark, base, "documents"))
    return rows.select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed",
    )
