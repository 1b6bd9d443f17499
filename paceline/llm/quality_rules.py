"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule; a policy is a set of rules, applied
later by masking the bits, so changing a policy never reads a text again.

Only Spark expressions run here.  Words are runs of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.  A null or
empty text has no words: all measures are 0 and ``too_short`` fails.
Each input row gives one ledger row, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Rule name -> SQL condition over the measures.  A rule's bit is its place in this table,
#: so new rules go at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "100 * n_dup_lines > 40 * n_lines",
    "exclamations": "2 * n_exclamations > n_words",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}

#: Named versions of the rules in force.
POLICIES = {
    "base-1": ["too_short", "repeated_phrases"],
    "web-1": list(RULES),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations"]


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of some one-byte characters occurs."""
    left = F.octet_length(text)
    return sum((left - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


#: Positions covered by 3-word windows that occur twice or more: windows are sorted by hash,
#: so that equal ones are neighbours, and the words under each repeated window are counted once.
REPEATED_WORDS = """
    size(array_distinct(flatten(transform(
        filter(_sorted, (w, i) -> coalesce(w.h = get(_sorted, i - 1).h, false)
                               or coalesce(w.h = get(_sorted, i + 1).h, false)),
        w -> array(w.i, w.i + 1, w.i + 2)))))"""


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row``, beside the measures of its text."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITE_SPACE))
    df = docs.select(F.struct("*").alias("row"), body.alias("_text"), F.when(trimmed == "", F.array().cast("array<string>"))
                     .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"))
    df = df.withColumns({
        "_lines": F.expr(r"filter(split(_text, '\n'), x -> btrim(x, ' \t\n\u000b\u000c\r') != '')"),
        "_windows": F.expr("slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))),"
                           " 1, greatest(size(_words) - 2, 0))"),
    })
    df = df.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), null,"
        " array_sort(transform(_windows, (h, i) -> struct(h as h, i as i))))"))
    return df.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_sorted").isNull(), 0).otherwise(F.expr(REPEATED_WORDS)).cast("long").alias("n_repeat_words"),
        _occurrences(F.col("_text"), "!").cast("long").alias("n_exclamations"))


def with_failures(measures: DataFrame) -> DataFrame:
    """Adds ``failed``: one bit for each rule that the measures break."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return measures.withColumn("failed", sum(bits, F.lit(0)).cast("long"))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, measures and failure bits."""
    return with_failures(measured(docs, text)).select(F.col(f"row.{key}").alias(key), *MEASURES, "failed")


def passes(policy: str) -> Column:
    """Whether a ledger row breaks no rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def keep_good(docs: DataFrame, policy: str = "web-1", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    # Spark moves a filter below what it depends on and would repeat all measures for each mention;
    # it leaves one that needs a row's number in place.
    ledger = with_failures(measured(docs, text)).withColumn("_number", F.monotonically_increasing_id())
    return ledger.where(passes(policy) & (F.col("_number") >= 0)).select("row.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those it alone rejects.

    Documents are first counted by their failure pattern, of which there are few.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))).alias("pattern")) \
        .agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    each = patterns.select("pattern", "n", F.explode(rules).alias("r"))
    hit = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
