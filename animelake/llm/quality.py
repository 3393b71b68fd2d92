"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores the
measurements and one integer whose bit ``i`` is set if rule ``i`` failed.  A
policy is a version name with the mask of the rules it applies, so changing a
policy, comparing versions, or asking what a rule costs reads integers only and
never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from animelake.llm.storage import read_documents, stored
from animelake.llm.words import WHITE_SPACE, words

SYMBOLS = "#*$%&|<>"
#: Words in a row that count as a repeat when a text has them more than once.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails``, a condition on the measurements, is true."""

    name: str
    fails: str


#: Rules by bit.  New rules go to the end, so stored ledgers keep their meaning.
RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeats_itself", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)

#: Policies by version: the names of the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": ("too_short", "repeats_itself", "symbols", "repeated_lines", "odd_word_length"),
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[version])


def _characters(text: Column, but: str) -> Column:
    """Code points of a text that are not in ``but``."""
    return F.length(F.translate(text, but, ""))


def measurements(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, for every row; a null text has no words.

    ``n_repeat_words`` counts the words inside windows of eight words that the
    text holds at least twice, the first time included.  Windows are compared
    by 64-bit hashes within their text.  Only a text with a repeated window has
    its windows sorted, which brings equal ones together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    read = docs.select(
        F.col("doc_id").cast("long"),
        _characters(text, WHITE_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _characters(text, SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(words(text), lambda word: F.xxhash64(word)).alias("h"),
    )
    after = ", ".join(f"h[i + {k}]" for k in range(1, WINDOW))
    counted = read.select(
        "doc_id",
        F.size("h").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(h) < {WINDOW}, array(), transform(slice(h, 1, greatest(size(h) - {WINDOW - 1}, 0)), (x, i) -> xxhash64(x, {after})))").alias("w"),
    )
    ordered = F.expr("if(size(array_distinct(w)) = size(w), null, sort_array(transform(w, (x, i) -> struct(x, i))))")
    repeated = F.expr("sort_array(transform(filter(s, (e, k) -> (k > 0 and e.x = get(s, k - 1).x) or e.x = get(s, k + 1).x), e -> e.i))")
    covered = F.expr(f"coalesce(aggregate(transform(p, (at, k) -> least({WINDOW}, coalesce(get(p, k + 1) - at, {WINDOW}))), 0L, (sum, n) -> sum + n), 0L)")
    kept = [c for c in counted.columns if c != "w"]
    return counted.select(*kept, ordered.alias("s")).select(*kept, repeated.alias("p")).select(*kept, covered.alias("n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every row with ``failures``, the bits of the rules it fails."""
    bits = [F.when(F.expr(rule.fails), 1 << i).otherwise(0) for i, rule in enumerate(RULES)]
    return measurements(docs).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(version: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``failed`` documents, and those ``only`` it rejects.

    Documents are first counted by failure bits, so the shuffle carries at most
    one row for each combination of rules from every task.
    """
    mask = F.lit(policy_mask(version))
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r.name in POLICIES[version]))
    each = combinations.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    failed, only = F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("bits") == F.col("bit")
    return each.groupBy("rule").agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"), F.sum(F.when(only, F.col("n")).otherwise(0)).alias("only"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base policy and of version v1.

    The ledger is stored once; verdicts and the cost of each rule, a table of its own, are read from it.
    """
    ledger = stored(rule_ledger(read_documents(spark, folder)), "quality-ledger")
    costs = [ablation(ledger, version).withColumn("policy", F.lit(version)) for version in POLICIES]
    stored(reduce(DataFrame.unionByName, costs), "quality-rule-costs")
    verdicts = ledger.withColumn("base_failed", ~passes("base")).withColumn("kept", passes("v1"))
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *measured, "base_failed", "kept", "failures")
