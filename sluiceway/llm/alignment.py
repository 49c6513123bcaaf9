"""Cross-tokenizer alignment: which tokens of one vocabulary stand where those of another do.

A text is encoded by a byte-level vocabulary A and a piece vocabulary B.  Where tokens of
both end at the same byte, a group ends; all A tokens of a group are linked with all of its
B tokens.  A link counts by the number of documents that hold its pair of ids linked.

The ends of both encodings are merged by merge paths: binary searches on diagonals cut the
merge into pieces of equal work, however unevenly the two encodings split the text.  Each
piece is merged on its own, and groups that cross pieces are stitched by running totals.

Aligned documents are written once; pairs are counted from them.  The most frequent pairs,
a bounded number, are broadcast; links of all others are rated by a join.

Null and empty texts, and those whose tokens don't give back their bytes, have no tokens.
Repeated rows count as documents of their own.  Extra columns pass through; an input column
named like a result is replaced.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property
from typing import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import scratch_path, ship_package
from sluiceway.sources.tables import read_table

# How byte-level vocabularies split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Steps of a merge that one piece takes, and characters of text aligned at once.
PIECE = 64
CHARACTERS = 1 << 19
# Pairs counted before a task hands them on, and pairs broadcast at most.
HELD_PAIRS = 1 << 21
FREQUENT_PAIRS = 1 << 20
RESULTS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoders:
    """Both vocabularies, from the bytes of their files; built once per worker."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.byte_level, self.pieces = byte_level, pieces

    def __getstate__(self):
        return {"byte_level": self.byte_level, "pieces": self.pieces}

    @cached_property
    def a(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The encoder and the bytes of each token.  Ids must rise in the order of merges, as ranks do."""
        held = json.loads(self.byte_level)
        letters, special = _byte_letters(), {t["content"] for t in held["added_tokens"]}
        vocabulary = held["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in held["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not rise in the order of merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        return tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), _table({i: t for t, i in ranks.items()})

    @cached_property
    def b(self) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
        """The encoder and the bytes of each piece."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return model, _table({i: bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                              for i, n in enumerate(names)})

    @cached_property
    def names(self) -> np.ndarray:
        """Decimal ids followed by each of the separators ``,`` ``|`` ``;``."""
        size = max(len(self.a[1]), len(self.b[1]))
        return np.array([[f"{i}{c}" for c in ",|;"] for i in range(size)], object)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both encodings of a space and each text; none for texts that they don't give back."""
        (first, first_bytes), (second, second_bytes) = self.a, self.b
        none = np.empty(0, np.int64)
        a, b = [], []
        for text, pieces in zip(texts, second.encode([t or "" for t in texts], num_threads=1)):
            whole = " " + (text or "")
            ids, pieces = first.encode_to_numpy(whole, disallowed_special=()).astype(np.int64), np.array(pieces, np.int64)
            same = text and b"".join(first_bytes[ids]) == b"".join(second_bytes[pieces]) == whole.encode()
            a.append(ids if same else none)
            b.append(pieces if same else none)
        return a, b


def _table(tokens: dict[int, bytes]) -> np.ndarray:
    """Token bytes by id; ids have less than 20 bits."""
    found = np.full(max(tokens) + 1, b"", object)
    for i, token in tokens.items():
        found[i] = token
    return found


def merge_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token, from their rising byte ends; the last ends are equal."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, PIECE)
    # How many A ends lie before each diagonal: A comes first among equal ends.
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more | (low >= high), high, middle)
    i, j = low, diagonal - low
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    from_a, closes = np.zeros((PIECE, len(diagonal)), bool), np.zeros((PIECE, len(diagonal)), bool)
    for step in range(PIECE):
        end_a, end_b = a[i], b[j]
        from_a[step] = end_a <= end_b
        # A group closes with the B token that ends where the A token before it does.
        closes[step] = ~from_a[step] & (a[i - 1] == end_b)
        i, j = np.minimum(i + from_a[step], len(a) - 1), np.minimum(j + ~from_a[step], len(b) - 1)
    # Groups are numbered within each piece, then by what earlier pieces have closed.
    within = np.cumsum(closes, axis=0)
    group = (within - closes + np.cumsum(within[-1]) - within[-1]).T.ravel()[:total]
    from_a = from_a.T.ravel()[:total]
    return group[from_a], group[~from_a]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, times) of the different ids of each group."""
    found, times = np.unique(group << 20 | ids, return_counts=True)
    return found >> 20, found & (1 << 20) - 1, times


def align(texts: list[str | None], encoders: Encoders) -> pd.DataFrame:
    """One row of ``RESULTS`` per text; ``pairs`` (A id << 20 | B id) and ``times`` are packed 64-bit integers."""
    ids_a, ids_b = encoders.encode(texts)
    count_a, count_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
    result = pd.DataFrame({"n_a": count_a, "n_b": count_b, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": b"", "times": b""})
    if not count_a.sum():
        return result
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    sizes = [np.fromiter(map(len, table[1][ids]), np.int64, len(ids)) for table, ids in ((encoders.a, a), (encoders.b, b))]
    # The texts are merged as one: each ends with a group.
    group_a, group_b = merge_groups(*map(np.cumsum, sizes))
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    owner = np.zeros(len(in_a), np.int64)
    owner[group_a] = np.repeat(np.arange(len(texts)), count_a)
    result["n_groups"] = np.bincount(owner, minlength=len(texts))
    # Within a group the A tokens come first.
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    written = np.empty(len(a) + len(b), object)
    last = np.diff(group_a, append=-1) != 0
    written[np.arange(len(a)) + before_b[group_a]] = encoders.names[a, last.astype(np.int64)]
    last = np.diff(group_b, append=-1) != 0
    written[np.arange(len(b)) + (before_a + in_a)[group_b]] = encoders.names[b, 2 * last]
    ends = np.cumsum(count_a + count_b)
    result["groups_sha256"] = [hashlib.sha256("".join(written[end - n:end])[:-1].encode()).hexdigest() if n else ""
                               for n, end in zip((count_a + count_b).tolist(), ends.tolist())]
    # Ids that a group repeats are counted first, so a long group is never paired token by token.
    (group, a, times), (of, b, times_b) = _counted(group_a, a), _counted(group_b, b)
    partners = np.bincount(of)
    first = np.cumsum(partners) - partners
    n = partners[group]
    at = np.repeat(first[group] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    times = np.repeat(times, n) * times_b[at]
    key = np.repeat(owner[group], n) << 40 | np.repeat(a, n) << 20 | b[at]
    order = np.argsort(key)
    key, start = np.unique(key[order], return_index=True)
    times = np.add.reduceat(times[order], start)
    cut = np.searchsorted(key >> 40, np.arange(len(texts) + 1))
    result["n_links"] = np.diff(np.append(0, np.cumsum(times))[cut])
    key &= (1 << 40) - 1
    result["pairs"] = [key[i:j].tobytes() for i, j in zip(cut, cut[1:])]
    result["times"] = [times[i:j].tobytes() for i, j in zip(cut, cut[1:])]
    return result


def _portions(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows with about ``CHARACTERS`` of text; a longer text is a run of its own."""
    portion = (texts.str.len().fillna(0).cumsum() // CHARACTERS).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    return (slice(i, j) for i, j in zip(edges, edges[1:]))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``RESULTS`` for the vocabularies in these two files, which the driver reads."""
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    encoders = spark.sparkContext.broadcast(Encoders(*files))
    own = [c for c in docs.columns if c != text and c not in RESULTS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _portions(batch["__text"]):
                rows = batch[part].reset_index(drop=True)
                yield pd.concat([rows[own], align(rows["__text"].tolist(), encoders.value)], axis=1)

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own),
                        "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary"])
    return docs.select(*own, F.col(text).alias("__text")).mapInPandas(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, pair, n, best): the documents that hold each pair, and whether no pair of its A id has more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def total() -> pd.DataFrame:
            pair, n = np.unique(np.frombuffer(b"".join(held), np.int64), return_counts=True)
            return pd.DataFrame({"pair": pair, "n": n})

        held, size = [], 0
        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(pairs)
                size += len(pairs) // 8
                if size > HELD_PAIRS:
                    yield total()
                    held, size = [], 0
        yield total()

    counts = aligned.select("pairs").mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    path = scratch_path(aligned.sparkSession, "pairs")
    counts.withColumn("a", F.shiftright("pair", 20)).write.parquet(path)
    counts = aligned.sparkSession.read.parquet(path)
    # One row per id of the vocabulary.
    return counts.join(F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most"))), "a").select(
        "a", "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, most: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace the packed links of a written table by ``n_best`` and ``count_sum``.

    At most ``most`` pairs are broadcast; the others meet their documents in a join.
    """
    spark = aligned.sparkSession
    counts = pair_counts(aligned)
    # Eight levels for each doubling of the count: a short list, however many pairs there are.
    level = F.floor(8 * F.log2("n")).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    totals = np.cumsum([r["count"] for r in levels])
    lowest = min((r["level"] for r, total in zip(levels, totals) if total <= most), default=1 << 30)
    frequent = counts.where(level >= lowest).select("pair", "n", "best").toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((frequent["pair"].to_numpy(np.int64), np.append(frequent["n"].to_numpy(np.int64), 0),
                                          np.append(frequent["best"].to_numpy(bool), False)))

    def look_up(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, pair, times, place in the list of frequent pairs or its end)."""
        pair, times = (np.frombuffer(b"".join(batch[c]), np.int64) for c in ("pairs", "times"))
        row = np.repeat(np.arange(len(batch)), batch["pairs"].str.len() // 8)
        listed = known.value[0]
        at = np.searchsorted(listed, pair)
        if len(listed):
            at[listed[np.minimum(at, len(listed) - 1)] != pair] = len(listed)
        return row, pair, times, at

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, _, times, at = look_up(batch)
            cut = np.searchsorted(row, np.arange(len(batch) + 1))
            best, total = (np.diff(np.append(0, np.cumsum(times * known.value[k][at]))[cut]) for k in (2, 1))
            yield batch[own].assign(n_best=best, count_sum=total)

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, pair, times, at = look_up(batch)
            rare = at == len(known.value[0])
            yield pd.DataFrame({"__row": batch["__row"].to_numpy()[row[rare]], "pair": pair[rare], "times": times[rare]})

    own = [c for c in aligned.columns if c not in ("pairs", "times", "n_best", "count_sum")]
    schema = ", ".join([*(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in own), "n_best bigint, count_sum bigint"])
    rated = aligned.mapInPandas(rate, schema)
    if lowest <= 0:
        return rated.drop("__row")
    rest = (aligned.select("__row", "pairs", "times").mapInPandas(others, "__row bigint, pair bigint, times bigint")
            .join(counts.where(level < lowest), "pair").groupBy("__row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best"), F.sum(F.col("times") * F.col("n")).alias("__sum")))
    return (rated.join(rest, "__row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("__best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("__sum", F.lit(0))).drop("__row", "__best", "__sum"))


def link_tokens(docs: DataFrame, byte_level: str, pieces: str, text: str = "text", most: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``text`` by its counts of tokens, groups and links, and by how common its links are."""
    path = scratch_path(docs.sparkSession, "aligned")
    aligned = align_tokens(docs.withColumn("__row", F.monotonically_increasing_id()), byte_level, pieces, text)
    aligned.write.option("compression", "zstd").parquet(path)
    return rate_links(docs.sparkSession.read.parquet(path), most)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies in the folder ``tokenizers`` (default TOKENIZER_DIR) line up in every document."""
    held = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_tokens(docs, f"{held}/byte_bpe_50k.json", f"{held}/piece_bpe_32k.model").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
