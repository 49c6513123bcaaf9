"""License scan: which licenses a text names, and where.

Texts are read as words of letters and digits, with A-Z in lower case.  Hundreds of
ordered signatures (``license_signatures``) are matched against them, each only if the
text holds one of its gate words, so that most texts are settled by one look at their
words.  Signatures are tried in order, and a finding that shares words with one of an
earlier signature is dropped: "gnu general public license version 3" is not also
version unknown.  Plain phrases can be given besides; all their places are reported,
and no signature suppresses them.

Rows never meet, so hot sources and repeated rows change nothing.  Null and empty texts
have no words and no findings.  Extra columns pass through; an input column that is
named like a result is replaced.
"""

from __future__ import annotations

import re
from typing import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.license_signatures import SIGNATURES
from sluiceway.session import ship_package
from sluiceway.sources.tables import read_table

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
# A name with such words shortly before it grants a license; a name alone may only mention it.
GRANT = re.compile(r"(?<![^ ])(?:licen[sc]ed|released|distributed|available|published|provided|identifier|lizenziert|lizenz|"
                   r"licencia|licence|licencié|under|unter|bajo|sous)(?: [^ ]+){0,8} ?$".encode())
GRANT_BYTES = 120
GRANTED, NAMED = 1.0, 0.6
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
RESULTS = ["n_words", "phrases", "licenses"]
FINDING = "array<struct<label: string, first_word: bigint, n_words: bigint, score: double>>"


def _whole(pattern: bytes, end: bytes = b"(?![^ ])") -> re.Pattern:
    """``pattern`` from the start of a word to the ``end`` of one."""
    return re.compile(b"(?<![^ ])" + pattern + end)


def signatures(lines: str = SIGNATURES) -> tuple[list[tuple[str, re.Pattern]], dict[bytes, list[int]]]:
    """The (label, pattern) of each line in order, and the lines that each gate word opens."""
    rules, gates = [], {}
    for line in filter(None, lines.splitlines()):
        label, gate, pattern = line.split(": ", 2)
        for word in gate.split():
            gates.setdefault(word.encode(), []).append(len(rules))
        pattern = pattern.replace("{v}", "(?:(?:version|ver|v) ?)?").replace("{lic}", "licen[cs]e")
        rules.append((label, _whole(b"(" + pattern.encode() + b")")))
    return rules, gates


def find_licenses(text: str | None, rules, gates, phrases) -> tuple[int, list[tuple], list[tuple]]:
    """The number of words of ``text``, the places of ``phrases``, and what the signatures find, by place."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
    held = set(words)
    opened = sorted({rule for word in gates.keys() & held for rule in gates[word]})
    sought = [(label, phrase) for label, phrase in phrases if held.issuperset(phrase.split())]
    if not opened and not sought:
        return len(words), [], []
    plain = b" ".join(words)

    def places(pattern: re.Pattern) -> Iterator[tuple[int, int, float]]:
        word, at = 0, 0
        for match in pattern.finditer(plain):
            word, at = word + plain.count(b" ", at, match.start()), match.start()
            granted = GRANT.search(plain[max(0, at - GRANT_BYTES):at])
            yield word, match.group(1).count(b" ") + 1, GRANTED if granted else NAMED

    taken, found = bytearray(len(words)), []
    for label, pattern in (rules[k] for k in opened):
        for word, size, score in places(pattern):
            if not any(taken[word:word + size]):
                taken[word:word + size] = b"\1" * size
                found.append((label, word, size, score))
    # Looking ahead finds places that overlap, too.
    named = [(label, *place) for label, phrase in sought for place in places(_whole(b"(?=(" + re.escape(phrase) + b")(?![^ ]))", b""))]
    return len(words), sorted(named, key=lambda f: f[1]), sorted(found, key=lambda f: f[1])


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  lines: str = SIGNATURES) -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``licenses``: the findings, each with its label, place and score.

    ``phrases`` maps labels to phrases of lower-case words; ``lines`` holds the signatures.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c not in RESULTS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules, gates = signatures(lines)
        wanted = [(label, phrase.encode()) for label, phrase in phrases.items()]
        for batch in batches:
            found = [find_licenses(t, rules, gates, wanted) for t in batch["__text"]]
            yield pd.concat([batch[own], pd.DataFrame(found, columns=RESULTS, index=batch.index)], axis=1)

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own),
                        f"n_words bigint, phrases {FINDING}, licenses {FINDING}"])
    return docs.select(*own, F.col(text).alias("__text")).mapInPandas(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names; the score is that of its surest finding, 0 without any."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.label") for c in columns)))), ",")
    scores = F.concat(F.col("phrases.score"), F.col("licenses.score"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"))
