"""Language identification that allows for texts in several languages.

Each language has a model of character trigrams within words.  A text is a mixture:
expectation-maximisation finds the share of each language from the likelihoods of
its words, and the set of languages is chosen by penalised likelihood, so that a few
odd words don't add a language.  The language with the largest share is the
prediction and its share the score.

Models are learned from a bounded number of labelled texts per language, chosen by hash,
and from all texts of a language that has fewer.  They keep the most frequent trigrams of
each language, so a model has a fixed size.  Texts that are null, or have no letter, are ``und`` with score
0.  Repeated rows are judged alike; extra columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.session import ship_package
from sluiceway.sources.tables import read_table

UNKNOWN = "und"
# Trigrams kept per language.
MOST_TRIGRAMS = 20_000
# About so many different labelled texts of each language are learned from.
LABELLED_TEXTS = 20_000
ROUNDS = 12
# Log-likelihood that a further language must gain: a part per text and a part per word.
PENALTY_TEXT, PENALTY_WORD = 6.0, 0.02
LETTER_RUN = re.compile(r"[^\W\d_]+")


def _letter_runs(text: str) -> list[str]:
    """Runs of letters in lower case; signs such as a half or a circled one are no letters."""
    runs = LETTER_RUN.findall(text.lower())
    return [part for run in runs for part in ([run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split())]


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Trigram codes of all words of a text, and the word each belongs to.

    Words are runs of letters, lower-cased, with a space on either side.  A code
    packs three characters of up to 21 bits.
    """
    joined = " " + "  ".join(_letter_runs(text)) + " "
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    if len(chars) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (chars[:-2] << 42) | (chars[1:-1] << 21) | chars[2:]
    # No trigram spans two words: those with two spaces in a row are dropped.
    inner = ~(((chars[:-2] == 32) & (chars[1:-1] == 32)) | ((chars[1:-1] == 32) & (chars[2:] == 32)))
    word = np.cumsum((chars[:-2] == 32) & (chars[1:-1] != 32)) - 1
    return codes[inner], word[inner]


class LanguageModel:
    """Trigram log-probabilities per language, looked up by a hashed table of codes."""

    def __init__(self, languages: list[str], codes: np.ndarray, logs: np.ndarray, floor: np.ndarray):
        self.languages, self.codes, self.logs, self.floor = languages, codes, logs, floor

    def word_logs(self, text: str) -> np.ndarray:
        """One row of log-likelihoods per word, one column per language."""
        codes, word = _codes(text)
        if not len(codes):
            return np.empty((0, len(self.languages)))
        distinct, at = np.unique(codes, return_inverse=True)
        place = np.minimum(np.searchsorted(self.codes, distinct), len(self.codes) - 1)
        known = self.codes[place] == distinct
        logs = np.where(known[:, None], self.logs[place], self.floor)[at]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        return np.add.reduceat(logs, starts, axis=0)

    def mixture(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The main language, its share, and the shares of all languages chosen."""
        logs = self.word_logs(text or "")
        if not len(logs):
            return UNKNOWN, 0.0, {}
        likely = np.exp(logs - logs.max(axis=1, keepdims=True))
        penalty = PENALTY_TEXT + PENALTY_WORD * len(logs)
        chosen = [int(np.argmax(logs.sum(axis=0)))]
        shares, total = np.ones(1), np.log(np.maximum(likely[:, chosen[0]], 1e-300)).sum()
        while len(chosen) < likely.shape[1]:
            # The full mixture names the best language to add; it stays if it pays for itself.
            rest = [k for k in range(likely.shape[1]) if k not in chosen]
            current = np.maximum(likely[:, chosen] @ shares, 1e-300)
            gains = np.log1p(0.1 * (likely[:, rest] / current[:, None] - 1)).sum(axis=0)
            if gains.max() <= 0:
                break
            tried = chosen + [rest[int(np.argmax(gains))]]
            fitted, reached = _shares(likely[:, tried])
            if reached - total <= penalty:
                break
            chosen, shares, total = tried, fitted, reached
        top = int(np.argmax(shares))
        return (self.languages[chosen[top]], float(shares[top]),
                {self.languages[k]: float(s) for k, s in zip(chosen, shares)})


def _shares(likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the mixing shares; also the log-likelihood reached."""
    shares = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(ROUNDS):
        owned = likely * shares
        shares = (owned / np.maximum(owned.sum(axis=1, keepdims=True), 1e-300)).mean(axis=0)
    return shares, float(np.log(np.maximum(likely @ shares, 1e-300)).sum())


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    most: int = MOST_TRIGRAMS, texts: int = LABELLED_TEXTS) -> LanguageModel:
    """Count trigrams per language over about ``texts`` labelled texts of each and keep the ``most`` frequent."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("lang")["text"]:
                # Texts are counted one by one, so a long one costs its own length only.
                total: Counter = Counter()
                for value in group:
                    codes, n = np.unique(_codes(value)[0], return_counts=True)
                    total.update(dict(zip(codes.tolist(), n.tolist())))
                yield pd.DataFrame({"lang": name, "code": list(total), "n": list(total.values())}).astype({"n": "int64", "code": "int64"})

    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    mark = F.xxhash64("text")
    # Copies are chosen together, so the share goes by different texts.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct(mark).alias("different"))
    shares = sizes.select(F.col("lang").alias("of"), F.when(F.col("n") <= texts, 1.0).otherwise(texts / F.col("different")).alias("share"))
    known = (known.join(F.broadcast(shares), F.col("lang") == F.col("of"))
             .where(F.pmod(mark, F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "lang"))
    counts = known.mapInPandas(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code")))
    # At most ``most`` rows per language.
    rows = ranked.where(F.col("rank") <= most).select("lang", "code", "n").toPandas()
    languages = sorted(rows["lang"].unique())
    codes = np.unique(rows["code"].to_numpy(np.int64))
    table = np.zeros((len(codes), len(languages)))
    table[np.searchsorted(codes, rows["code"]), np.searchsorted(languages, rows["lang"])] = rows["n"]
    totals = table.sum(axis=0) + 0.5 * (len(codes) + 1)
    return LanguageModel(list(languages), codes, np.log((table + 0.5) / totals), np.log(0.5 / totals))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (shares of all languages found); the text goes unless ``keep_text``."""
    ship_package(docs.sparkSession)
    if not model.languages:
        return docs.drop(*[] if keep_text else [text]).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                            "languages": F.lit(None).cast("map<string,double>")})
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "languages") and (keep_text or c != text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.mixture(value) for value in batch[text]]
            yield batch[kept].assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found],
                                     languages=[f[2] for f in found])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept),
                        "lang_pred string, score double, languages map<string,double>"])
    return docs.select(*dict.fromkeys([*kept, text])).mapInPandas(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the three quarters of documents not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "languages")
