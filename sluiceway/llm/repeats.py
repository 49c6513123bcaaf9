"""Removing passages that an earlier document already holds, to the byte.

A byte goes if some string of 50 bytes that covers it also starts in a document with
a smaller id.  Strings are judged on the input, and none crosses documents.

Strings are sorted as a suffix array is, by bucket-pointer refinement: bytes fall
into buckets by their next 8 bytes, and a bucket is refined by the buckets at later
offsets, so that each pass reuses the last one's result: 8, 16, 32, then 50 bytes.

Only strings that can repeat are sorted.  Each string is filed under its smallest
16-byte hash (its anchor), which equal strings share.  A first pass finds anchors
that occur in two documents; a second ships the strings around those.  A task ships
a passage once, however many of its documents hold it, so a passage that a third of
all documents share stays small.  The strings around a very common anchor are filed
one by one, each under its own hash, so that ever new surroundings of one line are
spread over all tasks.

Null and empty texts lose nothing.  Documents without an id come last.  Of documents
with equal ids neither counts as earlier.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluiceway.session import brief_shuffles, reliable_checkpoint, ship_package
from sluiceway.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
SPAN = LENGTH - ANCHOR + 1
BLOCK = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)
# Anchors found in two documents are kept as bits of a table of this size (8 MB).
TABLE_BITS = 26
# Bytes of passages sorted at once, which takes some 40 times that memory.  Passages of one anchor stay together.
SORTED_BYTES = 1 << 20
# Anchors that occur more often have their strings filed one by one; a passage has at most 84 bytes.
CROWD = 4 * SORTED_BYTES // (LENGTH + SPAN - 1)
LAST = (1 << 63) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * MIX
    return x ^ (x >> np.uint64(29))


def _words(data: bytes, count: int) -> np.ndarray:
    """The 8 bytes from each of the first ``count`` places, as integers."""
    return np.ndarray((count,), "<u8", data, 0, (1,))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one anchor: its hash, and the first and last start."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[at:at + BLOCK + LENGTH - 1]
        eight = _words(part, len(part) - 7)
        hashes = _mix(_mix(eight[:-8]) + eight[8:])
        # The low bits hold the place, so that the first of equal hashes wins.
        low = np.uint64((1 << 20) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < SPAN:
            least = np.minimum(least[:width - SPAN], least[SPAN - width:])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append((hashes[place[first]].view(np.int64), first + at, np.append(first[1:], len(place)) - 1 + at))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _short(hashes: np.ndarray) -> np.ndarray:
    """40 bits of each hash: enough to tell anchors apart, and small to shuffle."""
    return (hashes.view(np.uint64) >> np.uint64(24)).view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _shared_anchors(docs: DataFrame, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of bits, set for anchors found in two documents, and for those that also occur more than ``crowd`` times."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                found = [np.unique(_short(anchors(_bytes(t))[0]), return_counts=True) for t in part["text"]]
                yield pd.DataFrame({"anchor": np.concatenate([f for f, _ in found]), "n": np.concatenate([n for _, n in found]),
                                    "id": np.repeat(part["id"].to_numpy(), [len(f) for f, _ in found])})

    each = (docs.mapInPandas(scan, "anchor bigint, n int, id bigint").groupBy("anchor")
            .agg(F.min("id").alias("a"), F.max("id").alias("b"), F.sum("n").alias("n")))
    slot = F.col("anchor") % (1 << TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
    with brief_shuffles(docs.sparkSession):
        rows = (each.where("a < b").groupBy((slot / 64).cast("int").alias("at"))
                .agg(F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("n") > crowd, bit).otherwise(0)).alias("crowded")).toArrow().to_pandas())
    tables = np.zeros((2, 1 << (TABLE_BITS - 6)), np.int64)
    tables[:, rows["at"].to_numpy(np.int64)] = rows["bits"], rows["crowded"]
    return tables[0].view(np.uint8), tables[1].view(np.uint8)


def _is_set(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones."""
    order = np.argsort(values)
    ordered = values[order]
    steps = np.zeros(len(values), bool)
    steps[1:] = ordered[1:] != ordered[:-1]
    del ordered
    found = np.empty(len(values), np.int32)
    found[order] = np.cumsum(steps, dtype=np.int32)
    return found


def earlier_strings(passages: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, first, last) of runs of 50-byte strings that a passage of a smaller id also holds.

    Bucket-pointer refinement over all places of all passages.
    """
    if not passages:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    data = b"".join(passages)
    bucket = _ranks(_words(data + bytes(8), len(data)))
    depth = 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        # Buckets of one place are final; the others are told apart by the bucket a step on.
        crowded = np.flatnonzero(np.bincount(bucket)[bucket] > 1)
        pair = bucket[crowded].astype(np.int64) * (len(bucket) + 1)
        pair += np.where(crowded + step < len(bucket), bucket[np.minimum(crowded + step, len(bucket) - 1)], -1) + 1
        refined = _ranks(pair)
        del pair
        alone = np.ones(len(bucket), bool)
        alone[crowded] = False
        bucket[crowded] = refined
        bucket[alone] = (refined.max() + 1 if len(refined) else 0) + np.arange(alone.sum(), dtype=np.int32)
        depth += step
    owner = np.repeat(np.arange(len(passages), dtype=np.int32), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - starts[owner]
    whole = np.flatnonzero(place <= sizes[owner] - LENGTH)
    least = np.full(bucket.max() + 1 if len(bucket) else 0, LAST, np.int64)
    np.minimum.at(least, bucket[whole], ids[owner[whole]])
    gone = whole[least[bucket[whole]] < ids[owner[whole]]]
    if not len(gone):
        return gone, gone, gone
    cut = np.flatnonzero((np.diff(gone) != 1) | (np.diff(owner[gone]) != 0))
    first, last = gone[np.append(0, cut + 1)], gone[np.append(cut, len(gone) - 1)]
    return owner[first], place[first], place[last]


def filed_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(anchor, id, mark, first, last, passage) of all strings of ``docs`` (id, mark, text) that can repeat.

    Equal strings have equal anchors.  ``passage`` is null if an earlier document is known to hold all of it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(_shared_anchors(docs.select("id", "text"), crowd))

    def ship(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 64):
                rows = []
                for doc, mark, text in batch[["id", "mark", "text"]][at:at + 64].itertuples(index=False):
                    data = _bytes(text)
                    hashes, first, last = anchors(data)
                    slot = _short(hashes) & ((1 << TABLE_BITS) - 1)
                    held = np.flatnonzero(_is_set(shared.value[0], slot))
                    crowded = _is_set(shared.value[1], slot[held])
                    runs = list(zip(hashes[held].tolist(), first[held].tolist(), last[held].tolist()))
                    if crowded.any():
                        single = [(xxh64_intdigest(data[i:i + LENGTH]) - (1 << 63), i, i)
                                  for k in np.flatnonzero(crowded).tolist() for i in range(runs[k][1], runs[k][2] + 1)]
                        runs = [runs[k] for k in np.flatnonzero(~crowded).tolist()] + single
                    for anchor, a, b in runs:
                        passage = data[a:b + LENGTH]
                        name = hash(passage)
                        if seen.get(name, LAST) < doc:
                            # An earlier document of this task holds all of it; the key only spreads the row.
                            rows.append((mark ^ a, doc, mark, a, b, None))
                        else:
                            seen[name] = doc
                            rows.append((anchor, doc, mark, a, b, passage))
                if len(seen) > 1 << 20:
                    seen.clear()
                yield pd.DataFrame(rows, columns=["anchor", "id", "mark", "first", "last", "passage"])

    return docs.mapInPandas(ship, "anchor bigint, id bigint, mark bigint, first int, last int, passage binary")


def repeated_runs(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(id, mark, first, last) of byte ranges to remove, from ``docs`` (id, mark, text)."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def judged(rows: pd.DataFrame) -> pd.DataFrame:
            names = pd.factorize(rows["passage"])[0]
            ids = rows["id"].to_numpy(np.int64)
            least = np.full(names.max(initial=-1) + 1, LAST, np.int64)
            np.minimum.at(least, names, ids)
            begin, end = rows["first"].to_numpy(np.int64), rows["last"].to_numpy(np.int64)
            later = ids > least[names]
            whole = pd.DataFrame({"row": np.flatnonzero(later), "first": begin[later], "last": end[later] + LENGTH - 1})
            # Passages that differ may still share strings, if they have their anchor in common.
            distinct = np.unique(names, return_index=True)[1]
            anchor = rows["anchor"].to_numpy()[distinct]
            mixed = distinct[pd.Series(anchor).duplicated(keep=False).to_numpy()]
            owner, first, last = earlier_strings(rows["passage"].iloc[mixed].tolist(), least[names[mixed]])
            parts = pd.DataFrame({"name": names[mixed][owner], "from": first, "to": last}).merge(
                pd.DataFrame({"name": names[~later], "row": np.flatnonzero(~later)}), on="name")
            start = begin[parts["row"]]
            some = pd.DataFrame({"row": parts["row"], "first": start + parts["from"], "last": start + parts["to"] + LENGTH - 1})
            found = pd.concat([whole, some])
            return pd.DataFrame({"id": ids[found["row"]], "mark": rows["mark"].to_numpy()[found["row"]],
                                 "first": found["first"].to_numpy(), "last": found["last"].to_numpy()})

        held, size = [], 0
        for batch in batches:
            known = batch["passage"].isna()
            yield batch.loc[known, ["id", "mark", "first", "last"]].assign(last=batch["last"][known] + LENGTH - 1)
            rows = batch[~known]
            held.append(rows)
            size += int(rows["passage"].str.len().sum())
            if size >= SORTED_BYTES:
                # An anchor's passages come together, so all but the last anchor's are complete.
                rows = pd.concat(held)
                open_rows = rows["anchor"] == rows["anchor"].iloc[-1]
                yield judged(rows[~open_rows])
                held, size = [rows[open_rows]], 0
        if held:
            yield judged(pd.concat(held))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (filed_passages(docs, crowd).repartition(partitions, "anchor").sortWithinPartitions("anchor")
            .mapInPandas(sort, "id bigint, mark bigint, first int, last int"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text by ``kept`` (binary) and add ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``id_col`` must be an integer column.
    """
    own = [c for c in docs.columns if c not in (text, "kept", "n_bytes", "n_removed", "n_spans")]
    keyed = docs.select(*own, F.col(text).alias("__text"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("__id"),
                        F.xxhash64(text).alias("__mark"))
    runs = repeated_runs(keyed.select(F.col("__id").alias("id"), F.col("__mark").alias("mark"), F.col("__text").alias("text")))
    # A text has at most one run per byte, so these lists are no longer than the text.  They are
    # stored, so that the filed passages are off the disks before the texts are shuffled.
    cuts = reliable_checkpoint(runs.groupBy(F.col("id").alias("__id"), F.col("mark").alias("__mark")).agg(
        F.collect_list("first").alias("__first"), F.collect_list("last").alias("__last")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value, first, last in zip(batch["__text"], batch["__first"], batch["__last"]):
                data, spans = _bytes(value), 0
                size, kept = len(data), data
                if first is not None and len(first):
                    edge = np.zeros(size + 1, np.int64)
                    np.add.at(edge, np.asarray(first), 1)
                    np.add.at(edge, np.asarray(last) + 1, -1)
                    gone = np.cumsum(edge)[:size] > 0
                    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                found.append((kept, size, size - len(kept), spans))
            yield pd.concat([batch[own].reset_index(drop=True), pd.DataFrame(found, columns=["kept", "n_bytes", "n_removed", "n_spans"])], axis=1)

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own),
                        "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"])
    return keyed.join(cuts, ["__id", "__mark"], "left").mapInPandas(cut, schema)


def readable(kept: str) -> Column:
    """The text of a binary column without pieces of characters that a cut has split."""
    # Split characters decode to the replacement mark; one that the text itself has may go with them.
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
