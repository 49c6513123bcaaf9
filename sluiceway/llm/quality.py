"""Quality rules kept as a ledger: every rule is evaluated once and stored as one bit.

``rule_ledger`` measures each text and sets a bit in ``failures`` per failed rule.
A policy is a version name and the set of rules that reject, so a new policy is a
bitwise test of stored ledgers, without reading the texts again.  ``ablation``
reports from ledgers alone what each rule of a policy adds.

Abusive texts are found by a list of English insults and, in any language, by word
beginnings that ``learn_abusive_terms`` finds far more often in texts labelled toxic.

All work is done by SQL functions.  Rows never meet each other, so a hot source or
repeated rows change nothing.  Null and empty texts have no words and fail
``few_words``; extra columns of the input pass through.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.text import WHITE_SPACE, bind, window_hashes, words
from sluiceway.sources.tables import read_table

# English words that are insults in any context; ``abusive_words`` goes by their share of all words.
INSULTS = ("bastard", "dumbass", "idiot", "imbecile", "moron", "retard", "scumbag")
# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8
# Abusive terms are word beginnings of so many letters, learned from at most so many labelled texts.
TERM_LETTERS = 4
LABELLED_TEXTS = 20_000
# A term occurs in so many toxic texts, and in so many times as large a share of them as of the others.
TERM_TEXTS, TERM_RATIO = 3, 20
MOST_TERMS = 1000


def _unusual_words() -> Column:
    return ~F.col("word_chars").between(2.5 * F.col("n_words"), 12 * F.col("n_words"))


def _rules() -> dict[str, Column]:
    n, c = F.col("n_words"), F.col
    return {
        "few_words": n < 20,
        "repeated_windows": 100 * c("n_repeat_words") > 30 * n,
        "symbols": 10 * c("n_symbols") > n,
        "duplicate_lines": 10 * c("n_dup_lines") > 3 * c("n_lines"),
        # With a quarter of such letters, white space no longer tells words apart.
        "word_length": _unusual_words() & (4 * c("n_unspaced") < c("word_chars")),
        "shouting": 2 * c("n_capitals") > c("word_chars"),
        "stutter": 5 * c("n_stutters") > n,
        "abusive_words": 100 * c("n_insults") > n,
        "abusive_terms": 100 * c("n_abusive") > n,
    }


# Bit order of the ledger.  Append new rules; never reorder stored ones.
RULE_NAMES = ("few_words", "repeated_windows", "symbols", "duplicate_lines", "word_length", "shouting",
              "stutter", "abusive_words", "abusive_terms")


@dataclass(frozen=True)
class Policy:
    """A named version of the set of rules that reject a document."""

    version: str
    rules: tuple[str, ...] = field(default=RULE_NAMES)

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(name) for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-3")


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in ``hashes``."""
    keyed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    last = F.size(hashes) - 1
    starts = bind(keyed, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda e, k: ((k > 0) & (F.get(s, k - 1)["h"] == e["h"]))
                 | ((k < last) & (F.get(s, k + 1)["h"] == e["h"]))), lambda e: e["i"])))
    return bind(starts, lambda r: F.aggregate(
        F.transform(r, lambda p, k: F.least(F.lit(REPEAT_WIDTH), F.coalesce(F.get(r, k + 1) - p, F.lit(REPEAT_WIDTH)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x))


def _repeat_words(tokens: Column) -> Column:
    return bind(window_hashes(tokens, REPEAT_WIDTH), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(_covered(h)))


def _stutters(tokens: Column) -> Column:
    return F.size(F.filter(F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                                      lambda a, b: a == b), lambda same: same))


def learn_abusive_terms(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> list[str]:
    """Word beginnings typical of texts that ``labels`` (key, toxic) calls toxic; none without such texts.

    The labelled sample and the list of terms are bounded, whatever the number of documents.
    """
    sample = (labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull())
              .select(key, (F.col("toxic") != 0).cast("bigint").alias("toxic")).distinct()
              .orderBy(F.xxhash64(key), key, "toxic").limit(LABELLED_TEXTS))
    letters = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+")
    begins = F.array_distinct(F.transform(letters, lambda w: F.substring(w, 1, TERM_LETTERS)))
    found = (docs.select(key, text).join(F.broadcast(sample), key)
             .select("toxic", F.explode(begins).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    whole = sample.agg(F.sum("toxic").alias("all_bad"), F.sum(1 - F.col("toxic")).alias("all_good"))
    typical = (F.col("bad") * F.col("all_good") >= TERM_RATIO * (F.col("good") + 0.5) * F.col("all_bad"))
    terms = (found.where((F.col("term") != "") & (F.col("bad") >= TERM_TEXTS)).join(F.broadcast(whole), typical)
             .orderBy(F.desc("bad"), "term").limit(MOST_TERMS))
    return [row["term"] for row in terms.select("term").collect()]


def _count_terms(lowered: Column, terms: list[str]) -> Column:
    """Words that begin with one of ``terms``; terms of fewer letters are whole words."""
    if not terms:
        return F.lit(0)
    ends = [re.escape(t) + ("" if len(t) == TERM_LETTERS else r"(?!\p{L})") for t in terms]
    return F.regexp_count(lowered, F.lit(rf"(?<!\p{{L}})(?:{'|'.join(ends)})"))


def measure(docs: DataFrame, text: str = "text", terms: list[str] | None = None) -> DataFrame:
    """Add the measurements that the rules use, all as bigint."""
    value = F.coalesce(F.col(text), F.lit(""))
    ink = F.translate(value, WHITE_SPACE, "")
    dropped = lambda chars: F.length(ink) - F.length(F.translate(ink, chars, ""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = bind(words(F.col(text)), lambda w: F.struct(
        F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words"), _stutters(w).alias("n_stutters")))
    line_counts = bind(lines, lambda l: F.struct(
        F.size(l).alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines")))
    found = docs.withColumns({
        "__words": counts, "__lines": line_counts,
        "word_chars": F.length(ink).cast("bigint"),
        "n_symbols": dropped(SYMBOLS).cast("bigint"),
        "n_capitals": dropped("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("bigint"),
        "n_abusive": _count_terms(F.lower(value), terms or []).cast("bigint"),
        "n_insults": F.regexp_count(F.lower(value), F.lit(rf"\b(?:{'|'.join(INSULTS)})\b")).cast("bigint"),
    })
    return found.withColumns({
        **{c: F.col(f"__words.{c}").cast("bigint") for c in ("n_words", "n_repeat_words", "n_stutters")},
        **{c: F.col(f"__lines.{c}").cast("bigint") for c in ("n_lines", "n_dup_lines")},
    }).drop("__words", "__lines").withColumn(
        # Only texts with unusual words need this count.
        "n_unspaced", F.when(_unusual_words(), F.regexp_count(value, F.lit(UNSPACED))).otherwise(0).cast("bigint"))


def rule_ledger(docs: DataFrame, text: str = "text", terms: list[str] | None = None) -> DataFrame:
    """Add the measurements and ``failures``, a bigint with bit i set if rule i fails."""
    rules = _rules()
    bits = [F.when(rules[name], F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
            for i, name in enumerate(RULE_NAMES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text, terms).withColumn("failures", total)


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    Ledgers are first counted by failure pattern, of which there are at most
    2^rules, so nothing but patterns is shuffled.
    """
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask).cast("bigint")).alias("pattern"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_NAMES.index(r)).cast("bigint").alias("bit"))
                      for r in policy.rules])
    each = patterns.select("pattern", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only_this_rule"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the standard policy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = rule_ledger(docs, terms=learn_abusive_terms(docs, read_table(spark, folder, "labels")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~(fails(BASE) | fails(STANDARD))).alias("kept"),
        "failures", F.lit(STANDARD.version).alias("policy"))
