"""Quality rules kept as a ledger: every rule is evaluated once per document.

The ledger holds what was measured and one bit per failed rule. A policy is a set of rules with a
version number, so changing the policy, comparing two of them or asking what a single rule costs
takes bitwise operations on the ledger instead of another pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once
from tallyloom.llm.word_columns import runs, split_words

# Words in a window that counts as repeated when the text holds it again.
WINDOW = 5

# Each rule's place is its bit. A rule that is false or null passes.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 12 * n_words",
    "short_words": "word_chars < 3 * n_words",
}
BASE_RULES = ["few_words", "repeated_words"]
# Mean word length depends on the script, so only the strict policy judges by it.
POLICIES = {
    1: BASE_RULES,
    2: [*BASE_RULES, "symbols", "repeated_lines"],
    3: list(RULES),
}
CURRENT_POLICY = 2


def _mask(rules: list[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """How many words lie in windows that occur at least twice.

    Only texts with a repeated window are sorted; equal windows are then neighbours.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(s: Column) -> Column:
        again = F.filter(s, lambda x, i: F.get(s, i + 1)["h"].eqNullSafe(x["h"])
                         | F.get(s, i - 1)["h"].eqNullSafe(x["h"]))
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"),
            (i + WINDOW).alias("end")), lambda a: a["n"])

    # A one-element transform binds the sorted array once for the lambdas that look around in it.
    found = F.get(F.transform(F.array(placed), lambda s: covered(places(s))), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def _measured(df: DataFrame, text: str) -> DataFrame:
    """``df`` plus the measurements and the bits of failed rules."""
    full = F.coalesce(F.col(text), F.lit(""))
    df = computed_once(df, {
        "_words": split_words(F.col(text)),
        "_lines": F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(full, F.lit(r"[#*$%&|<>]")).cast("long")})
    df = computed_once(df, {
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")
    df = computed_once(df, {"_windows": F.when(
        F.size("_hashes") > WINDOW, runs(F.col("_hashes"), WINDOW, F.xxhash64))
        .otherwise(F.array().cast("array<long>"))})
    df = computed_once(df, {"n_repeat_words": _repeated_words(
        F.col("_hashes"), F.col("_windows")).cast("long")}).drop("_hashes", "_windows")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
            for bit, rule in enumerate(RULES.values())]
    return computed_once(df, {"failed_rules": sum(bits[1:], bits[0]).cast("long")})


def passes(failed_rules: Column, rules: list[str]) -> Column:
    """Whether none of ``rules`` is among the failed ones."""
    return failed_rules.bitwiseAND(F.lit(_mask(rules))) == 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` for every row of ``docs``.

    ``n_words`` counts words, ``word_chars`` their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier
    line, and ``n_repeat_words`` the words in five-word windows that the text holds at least
    twice. A null text counts as an empty one, a repeated row gives a row each time, and other
    columns are ignored.
    """
    return _measured(docs.select("doc_id", "text"), "text").drop("text")


def quality_verdicts(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The ledger with ``base_failed`` (a basic rule failed) and ``kept`` (``policy`` passed)."""
    failed = F.col("failed_rules")
    return quality_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(failed, BASE_RULES)).alias("base_failed"),
        passes(failed, POLICIES[policy]).alias("kept"), "n_lines", "failed_rules")


def passing_documents(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    return _measured(rows, "text").where(
        passes(F.col("failed_rules"), POLICIES[policy])).select("doc.*")


def rule_ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """``rule, failed, only_reason`` for every rule of ``policy``.

    ``failed`` counts the documents that fail the rule, and ``only_reason`` those that the policy
    would keep without it. Documents are first counted per combination of failed rules, of which
    there are at most 64.
    """
    mask = _mask(POLICIES[policy])
    seen = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"),
                                         F.lit(_mask([name])).cast("long").alias("bit"))
                                for name in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (seen.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))),
                            F.lit(0)).alias("only_reason")))
