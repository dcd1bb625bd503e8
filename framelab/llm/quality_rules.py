"""Rule bitmask ledger for document quality.

Every rule is evaluated once per document.  The ledger stores the measurements and one bit per
failed rule, so that policies (which rules count, in which version) and ablations (what a policy
would keep without one of its rules) are bit operations on the ledger and never read texts again.

Null, empty and blank texts have no words: all measurements are 0 and the length rule fails.
Repeated rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framelab.llm.texts import packed, read_documents, words_of

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, an SQL condition on the measurements, is true."""

    name: str
    bit: int
    fails: str


#: Bits are never reused: a changed threshold is a new rule with a new bit.
RULES = (
    Rule("few_words", 0, "n_words < 50"),
    Rule("repeated_phrases", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "2 * n_dup_lines > n_lines"),
    Rule("short_words", 4, "word_chars < 2 * n_words"),
    Rule("long_words", 5, "word_chars > 15 * n_words"),
)

#: Names of the rules that count, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in POLICIES[policy])


def _repeat_words(words: str) -> Column:
    """Words that lie in a three-word window found at least twice in the array ``words``.

    Each window becomes one long: its hash above its position.  After sorting, equal windows are
    neighbours.  The position takes only the bits that the text's length needs, which leaves the
    hash 49 bits at 20,000 words and more in shorter texts.  Each ``transform(array(x), ...)[0]``
    names a value that is computed once.
    """
    return F.expr(f"""
      CASE WHEN size({words}) < 4 THEN 0L ELSE
      transform(array(length(bin(size({words})))), bits ->
        transform(array(sort_array(transform(slice({words}, 1, size({words}) - 2), (w, i) ->
            coalesce(shiftleft(xxhash64(w, {words}[i + 1], {words}[i + 2]), bits) | i, 0L)))), marks ->
          transform(array(sort_array(transform(filter(marks, (m, i) ->
              shiftright(m, bits) = shiftright(get(marks, i - 1), bits)
              OR shiftright(m, bits) = shiftright(get(marks, i + 1), bits)),
              m -> coalesce(m & (shiftleft(1L, bits) - 1), 0L)))), found ->
            aggregate(transform(found, (p, i) -> least(3L, coalesce(get(found, i + 1) - p, 3L))),
                      0L, (total, n) -> total + n))[0])[0])[0] END""")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the caller's columns) and the measurements, in one pass without a shuffle."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return (packed(docs, words_of(F.col(text)).alias("words"), lines.alias("lines"),
                   F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
            .select("row", "n_symbols",
                    F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeat_words("words").alias("n_repeat_words")))


def failure_bits(rules: tuple[Rule, ...] = RULES) -> Column:
    """One long with the bit of every failed rule set."""
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def passes(policy: str, failures: str = "failures", rules: tuple[Rule, ...] = RULES) -> Column:
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, measurements, failures): the ledger that policies and ablations are computed from."""
    return measured(docs, text).select(F.col(f"row.{key}").alias(key), *MEASUREMENTS,
                                       failure_bits(rules).alias("failures"))


def ablations(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only this rule rejects.

    The ledger is first counted by failure pattern, of which there are at most 2^rules.
    """
    mask = policy_mask(policy, rules)
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("pattern"))
                .agg(F.count(F.lit(1)).alias("n")))
    own = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
           for r in rules if r.name in POLICIES[policy]]
    return (patterns.select("pattern", "n", F.explode(F.array(*own)).alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0))
                 .alias("n_failed"),
                 F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def keep_passing(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that the policy keeps, with the caller's columns unchanged.

    ``explode`` drops the others.  A filter would be moved below the measurements and repeat them.
    """
    judged = measured(docs, text).select("row", failure_bits().alias("failures"))
    return judged.select(F.explode(F.when(passes(policy), F.array("row"))).alias("row")).select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and the verdict of the current policy for every document."""
    return rule_ledger(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures", "n_lines")
