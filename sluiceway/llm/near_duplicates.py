"""Near-duplicate documents by consistent weighted sampling.

A text is its set of five-word shingles, each weighted by how often it occurs there
and how rare its words are in the collection.  Consistent weighted sampling draws
shingles so that two texts draw the same one with a probability equal to their
weighted Jaccard similarity.  Texts that agree in a band of draws are candidates,
the draws of all bands discard unlikely pairs, and the texts themselves decide: 0.8
or more links them.  Linked texts form a class, also along chains.

Exact copies are one text throughout, so a crowd of copies costs no pairs.  Small
buckets are compared in full.  In a large one each text first meets the bucket's first,
which joins up most of a crowd of near copies.  Then all texts of large buckets are
joined exactly: two texts can only be similar enough if they share one of their rarest
shingles, so each is filed under those.  Where few texts meet, every pair of different
classes that can still reach the threshold is compared.  Shingles at which many meet join
their texts to crowds.  A crowd is dealt into blocks, each two of which one task compares
as matrices; only links that join up classes leave it, never pairs.

Null texts count as empty, and all empty texts are copies of each other.  Texts of
one to four words are one shingle.  Letter case matters not.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluiceway.llm.components import connected_components
from sluiceway.llm.text import most_frequent, numbered, slot, slots_of, text_key
from sluiceway.session import reliable_checkpoint, ship_package
from sluiceway.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 12, 3
DRAWS = BANDS * BAND_ROWS
# Pairs whose draws agree less are not compared; at 0.8 similarity that misses about one pair in 10,000.
LEAST_AGREEMENT = 0.5
# Words with an own rarity; all others count as the rarest of these.
COMMON_WORDS = 1 << 16
RARITY_LEVELS = 255
# Buckets of more texts than this are large.
SMALL_BUCKET = 5
PART_ROWS = 512
# Texts that meet at a shingle of more texts than this belong to a crowd.
SMALL_MEETING = 16
# A crowd's blocks hold about this many texts and characters at most.
BLOCK_ROWS, BLOCK_CHARS = 512, 16 << 20
COLUMNS_AT_ONCE = 4096
# Shingles are told apart by so many bits when their texts are counted.
COUNT_BITS = 22
# Sums of the same weights in another order may differ by this share.
ROUNDING = 1e-9
ROWS_AT_ONCE = 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def word_rarity(docs: DataFrame, text: str = "text", most: int = COMMON_WORDS) -> dict[bytes, int]:
    """Inverse document frequency of at most ``most`` frequent words, as levels from 1 to 255.

    All documents are counted; the table that comes back has a fixed size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(set(_words(value)))
                if len(seen) > 1 << 19:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    total = docs.count()
    counts = reliable_checkpoint(docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n bigint")
                                 .groupBy("word").agg(F.sum("n").alias("count")))
    found = most_frequent(counts, most, "count").toArrow().to_pandas()
    idf = np.log1p(total / found["count"].to_numpy(float))
    top = np.log1p(total / (found["count"].min() if len(found) else 1))
    levels = np.clip(np.round(RARITY_LEVELS * idf / top), 1, RARITY_LEVELS).astype(int)
    return {bytes(w): int(n) for w, n in zip(found["word"], levels)}


class Shingler(dict):
    """Weighted shingles of a text.  As a mapping it holds words seen so far: a hash whose low byte is the rarity."""

    MOST = 1 << 19

    def __init__(self, rarity: dict[bytes, int]):
        super().__init__()
        self.rarity = rarity

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        value = self[word] = ((xxh64_intdigest(word) & ~0xFF) | self.rarity.get(word, RARITY_LEVELS)) - (1 << 63)
        return value

    def shingles(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes in ascending order, and their weights."""
        found = _words(text)
        if not found:
            return np.empty(0, np.uint64), np.empty(0)
        values = np.fromiter(map(self.__getitem__, found), np.int64, len(found)).view(np.uint64)
        rarity = (values & np.uint64(0xFF)).astype(float)
        width = min(SHINGLE_WORDS, len(values))
        count = len(values) - width + 1
        mixed, rare = np.zeros(count, np.uint64), np.zeros(count)
        for i in range(width):
            mixed = (mixed ^ (values[i:i + count] >> np.uint64(29)) ^ values[i:i + count]) * MIX
            rare += rarity[i:i + count]
        hashes, first, times = np.unique(mixed, return_index=True, return_counts=True)
        return hashes, times * rare[first] / (width * RARITY_LEVELS)

    def similarity(self, a: str, b: str) -> float:
        """Weighted Jaccard similarity of two texts."""
        return _similarity(self.shingles(a), self.shingles(b))


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    (x, p), (y, q) = a, b
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(p[i], q[j]).sum()
    whole = p.sum() + q.sum() - shared
    return float(shared / whole) if whole else 1.0


class Sampler:
    """Improved consistent weighted sampling with ``DRAWS`` draws seeded by the shingles themselves."""

    def __init__(self) -> None:
        rng = np.random.default_rng(5)
        self.seeds = (rng.integers(1, 1 << 63, DRAWS, dtype=np.uint64) | np.uint64(1))[:, None]
        # Two gamma variables with shape 2, each by 16 hash bits; the second one as its log.
        self.gamma = rng.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
        self.log_gamma = np.log(rng.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)

    def draw(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray | None:
        """One 32-bit value per draw, naming the shingle drawn and its weight's step."""
        best, named = None, None
        draws = np.arange(DRAWS)
        # A slice at a time, so that a long text needs no more memory than a short one.
        for at in range(0, len(hashes), ROWS_AT_ONCE):
            part = hashes[at:at + ROWS_AT_ONCE]
            logs = np.log(weights[at:at + ROWS_AT_ONCE]).astype(np.float32)
            z = part ^ self.seeds
            z *= MIX
            z ^= z >> np.uint64(31)
            z *= np.uint64(0xBF58476D1CE4E5B9)
            bits = z.view(np.uint16).reshape(DRAWS, len(part), 4)
            r = self.gamma.take(bits[..., 3])
            offset = bits[..., 2] * np.float32(2.0 ** -16)
            step = logs / r
            step += offset
            np.floor(step, out=step)
            offset -= step
            offset -= 1
            offset *= r
            offset += self.log_gamma.take(bits[..., 1])
            low = offset.argmin(axis=1)
            here = offset[draws, low]
            name = ((part[low] + step[draws, low].astype(np.int64).view(np.uint64)) * MIX >> np.uint64(32)).astype(np.uint32)
            if best is None:
                best, named = here, name
            else:
                better = here < best
                best, named = np.where(better, here, best), np.where(better, name, named)
        return None if named is None else named.view(np.int32)


def signatures(docs: DataFrame, rarity, text: str) -> DataFrame:
    """(node, draws) per distinct text; ``draws`` is null for texts without words."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, sampler = Shingler(rarity.value), Sampler()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "draws": [sampler.draw(*shingler.shingles(t)) for t in batch["text"]]})

    drawn = docs.select(text_key(F.col(text)).alias("node"), F.col(text).alias("text")).mapInPandas(draw, "node string, draws array<int>")
    return drawn.groupBy("node").agg(F.any_value("draws").alias("draws"))


def _partners(members: Column) -> Column:
    """Pairs of an array: few members meet in full, many only meet the first."""
    reach = F.when(F.size(members) > SMALL_BUCKET, F.lit(1)).otherwise(F.lit(SMALL_BUCKET))
    return F.flatten(F.transform(members, lambda b, i: F.transform(
        F.slice(members, 1, F.least(i, reach)), lambda a: F.struct(a.alias("a"), b.alias("b")))))


def band_members(nodes: DataFrame) -> DataFrame:
    """(bucket, node) for every band of ``nodes`` (node, draws)."""
    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("draws", i * BAND_ROWS + 1, BAND_ROWS)) for i in range(BANDS)])
    return nodes.where("draws is not null").select("node", F.explode(bands).alias("bucket"))


def candidate_pairs(held: DataFrame) -> DataFrame:
    """Pairs of nodes that share a bucket of ``held`` (bucket, node); in a large bucket, pairs with its first."""
    held = held.select(F.struct(F.xxhash64("node").alias("at"), "node").alias("member"), "bucket")
    sizes = held.groupBy("bucket").agg(F.count("*").alias("n"), F.min("member").alias("first")).where("n > 1")
    parts = (held.join(sizes, "bucket")
             .groupBy("bucket", F.pmod(F.col("member.at"), F.ceil(F.col("n") / PART_ROWS)).alias("part"))
             .agg(F.array_sort(F.array_distinct(F.concat(F.collect_list("member"), F.array(F.min("first"))))).alias("members")))
    return (parts.select(F.explode(_partners(F.col("members.node"))).alias("pair"))
            .select(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")).distinct())


def _agreement(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` with ``same``, the number of equal draws."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("draws").alias(f"draws_{name}"))
    same = F.size(F.filter(F.zip_with("draws_a", "draws_b", lambda x, y: x == y), lambda s: s))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", same.alias("same"))


def _still_open(pairs: DataFrame, asked: DataFrame, links: DataFrame) -> DataFrame:
    """The ``pairs`` not ``asked`` yet whose ends the ``links`` found don't join within two steps.

    Each text has at most one link to an ``a`` before it, so following it twice leads most of a crowd to one text.
    """
    up = links.select(F.col("b").alias("node"), F.col("a").alias("up"))
    top = (up.join(links.select(F.col("b").alias("up"), F.col("a").alias("top")), "up", "left")
           .select("node", F.coalesce("top", "up").alias("top")))
    side = lambda name: top.select(F.col("node").alias(name), F.col("top").alias(f"top_{name}"))
    return (pairs.join(asked, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
            .where(F.coalesce("top_a", "a") != F.coalesce("top_b", "b")).select("a", "b"))


def _texts_of(named: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(node, text) of the nodes ``named``, once each."""
    keyed = docs.select(text_key(F.col(text)).alias("node"), F.col(text).alias("text"))
    return (keyed.join(slots_of(named, "node"), slot("node") == F.col("slot"), "left_semi")
            .join(named, "node", "left_semi").groupBy("node").agg(F.any_value("text").alias("text")))


def _verified(pairs: DataFrame, docs: DataFrame, text: str, rarity, threshold: float) -> DataFrame:
    texts = _texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), docs, text)
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(rarity.value)
        for batch in batches:
            near = [shingler.similarity(x, y) for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch[["a", "b"]].assign(similarity=near)

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.mapInPandas(compare, "a string, b string, similarity double").where(F.col("similarity") >= threshold)


def _shingle_levels(texts: DataFrame, rarity) -> np.ndarray:
    """By the low bits of a shingle, how many of ``texts`` hold it: 0 for one text, else the logarithm."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(rarity.value), np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                seen[(shingler.shingles(value)[0] & np.uint64(len(seen) - 1)).view(np.int64)] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"at": at, "n": seen[at]})

    found = texts.select("text").mapInPandas(count, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).where("n > 1").toArrow().to_pandas()
    levels = np.zeros(1 << COUNT_BITS, np.uint8)
    levels[found["at"].to_numpy(np.int64)] = np.ceil(4 * np.log2(found["n"].to_numpy(float)))
    return levels


def file_by_shingles(texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """(shingle, node, component, whole, rest, n, first): ``texts`` (node, component, text) under their rarest shingles.

    Shingles are put in one order, rare ones first.  Two texts can share no more than what follows
    their first common shingle in either, and that must suffice for the threshold.  Only shingles
    at which such a pair of different components may meet are kept, with their number of texts and the first of them.
    """
    levels = texts.sparkSession.sparkContext.broadcast(_shingle_levels(texts, rarity))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(rarity.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for node, component, value in batch[["node", "component", "text"]][at:at + 256].itertuples(index=False):
                    hashes, weights = shingler.shingles(value)
                    level = levels.value[(hashes & np.uint64(len(levels.value) - 1)).view(np.int64)]
                    order = np.lexsort((hashes, level))
                    rest = np.cumsum(weights[order][::-1])[::-1]
                    # A shingle that no other text holds leads to no pair.
                    head = np.flatnonzero((rest >= threshold * (1 - ROUNDING) * rest[:1]) & (level[order] > 0))
                    rows.append(pd.DataFrame({"shingle": hashes[order][head].view(np.int64), "node": node, "component": component,
                                              "whole": rest[:1].sum(), "rest": rest[head]}))
                yield pd.concat(rows)

    filed = reliable_checkpoint(texts.select("node", "component", "text").mapInPandas(
        file, "shingle bigint, node string, component string, whole double, rest double"))
    # The lighter text of a pair must have this much left.
    light = F.col("rest") >= 2 * _needed(threshold) * F.col("whole")
    met = (filed.groupBy("shingle").agg(F.count("*").alias("n"), F.count_if(light).alias("light"), F.min("node").alias("first"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
           .where("light > 0 and low < high").select("shingle", "n", "first"))
    return reliable_checkpoint(filed.join(met, "shingle"))


def _needed(threshold: float) -> float:
    """The share of two texts' summed weights that they must have in common."""
    return threshold / (1 + threshold) * (1 - ROUNDING)


def similar_candidates(filed: DataFrame, threshold: float) -> DataFrame:
    """Every pair of different components that meets where few texts are ``filed`` and can reach the threshold."""
    few = filed.where(F.col("n") <= SMALL_MEETING)
    a, b = few.alias("a"), few.alias("b")
    reach = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
             & (F.col("a.node") < F.col("b.node"))
             & (F.least("a.rest", "b.rest") >= _needed(threshold) * (F.col("a.whole") + F.col("b.whole"))))
    return a.join(b, reach).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _block_links(held: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, side: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join up the ``classes`` of texts (their shingles ``held``) as all similar pairs would.

    With two different values in ``side``, only pairs across them count.
    """
    known, times = np.unique(np.concatenate([h for h, _ in held]), return_counts=True)
    known = known[times > 1]
    whole = np.array([w.sum() for _, w in held])
    shared = np.zeros((len(held), len(held)), np.float32)
    places = [np.searchsorted(known, h) for h, _ in held]
    inside = [np.flatnonzero(known[np.minimum(p, len(known) - 1)] == h) if len(known) else p[:0] for p, (h, _) in zip(places, held)]
    places = [p[i] for p, i in zip(places, inside)]
    # The root of two weights' product is their minimum if they are equal, and more if not.
    roots = [np.sqrt(w[i]).astype(np.float32) for i, (_, w) in zip(inside, held)]
    for at in range(0, len(known), COLUMNS_AT_ONCE):
        part = np.zeros((len(held), min(COLUMNS_AT_ONCE, len(known) - at)), np.float32)
        for row, p, r in zip(part, places, roots):
            low, high = np.searchsorted(p, (at, at + COLUMNS_AT_ONCE))
            row[p[low:high] - at] = r[low:high]
        shared += part @ part.T
    # Single precision is off by far less than this share; what passes is compared exactly.
    near = shared >= _needed(threshold) * (1 - 1e-3) * (whole[:, None] + whole)
    if side.min() < side.max():
        near &= side[:, None] != side
    links, classes = [], classes.copy()
    for i in range(len(held)):
        others = np.flatnonzero(near[i, :i])
        others = others[classes[others] != classes[i]]
        while len(others):
            j, others = others[0], others[1:]
            if _similarity(held[i], held[j]) >= threshold:
                links.append((i, int(j)))
                classes[classes == classes[j]] = classes[i]
                others = others[classes[others] != classes[i]]
    return links


def crowd_links(filed: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Links (a, b) that join up components as all similar pairs would that meet where many texts are ``filed``."""
    meetings = filed.where(F.col("n") > SMALL_MEETING).select(F.col("node").alias("a"), F.col("first").alias("b"))
    crowds = reliable_checkpoint(connected_components(meetings).withColumnRenamed("component", "crowd"))
    members = reliable_checkpoint(texts.select("node", "component", "text").join(crowds, "node"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("text")) / BLOCK_CHARS)).cast("int")
    sizes = members.groupBy("crowd").agg(F.greatest(blocks, F.lit(1)).alias("blocks"))
    dealt = members.join(sizes, "crowd").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each block meets every block, itself included.
    cells = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        shingler = Shingler(rarity.value)
        held = [shingler.shingles(t) for t in rows["text"]]
        links = _block_links(held, pd.factorize(rows["component"])[0], rows["block"].to_numpy(), threshold)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype=object)

    return (cells.select("crowd", "low", "high", "block", "node", "component", "text")
            .groupBy("crowd", "low", "high").applyInPandas(compare, "a string, b string"))


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    side = lambda name: classes.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))


def text_classes(docs: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """(node, component) for every distinct text that is linked to another one."""
    spark = docs.sparkSession
    ship_package(spark)
    rarity = spark.sparkContext.broadcast(word_rarity(docs, text))
    nodes = reliable_checkpoint(signatures(docs, rarity, text))
    verified = lambda pairs: reliable_checkpoint(_verified(pairs, docs, text, rarity, threshold).select("a", "b"))
    held = band_members(nodes)
    pairs = reliable_checkpoint(_agreement(candidate_pairs(held), nodes).where(F.col("same") >= LEAST_AGREEMENT * DRAWS))
    # Each text's likeliest partner comes first; most other pairs are then joined already and need no texts.
    likeliest = reliable_checkpoint(pairs.groupBy("b").agg(F.max_by("a", F.struct("same", "a")).alias("a")).select("a", "b"))
    links = verified(likeliest)
    links = links.union(verified(reliable_checkpoint(_still_open(pairs.select("a", "b"), likeliest, links))))
    classes = reliable_checkpoint(connected_components(links))

    large = held.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BUCKET)
    crowded = reliable_checkpoint(held.join(large, "bucket", "left_semi").select("node").distinct()
                                  .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    if crowded.isEmpty():
        return classes
    texts = reliable_checkpoint(_texts_of(crowded.select("node"), docs, text).join(crowded, "node"))
    filed = file_by_shingles(texts, rarity, threshold)
    links = reliable_checkpoint(crowd_links(filed, texts, rarity, threshold))
    if not links.isEmpty():
        classes = reliable_checkpoint(connected_components(links.union(classes)))
    pairs = reliable_checkpoint(_agreement(_apart(similar_candidates(filed, threshold), classes), nodes))
    both = pairs.union(pairs.select("b", "a", "same"))
    likeliest = (both.groupBy("b").agg(F.max_by("a", F.struct("same", "a")).alias("a"))
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    for asked in (lambda: likeliest, lambda: _apart(pairs.select("a", "b"), classes)):
        links = verified(reliable_checkpoint(asked()))
        if not links.isEmpty():
            classes = reliable_checkpoint(connected_components(links.union(classes)))
    return classes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the text, with ``class_id`` (the smallest id of its class) and ``class_size``."""
    classes = text_classes(docs, text, threshold)
    kept = [c for c in docs.columns if c not in (text, "class_id", "class_size")]
    labelled = (docs.select(*kept, text_key(F.col(text)).alias("__node"))
                .join(classes.withColumnsRenamed({"node": "__node", "component": "__class"}), "__node", "left")
                .withColumn("__class", F.coalesce("__class", "__node")))
    named = labelled.groupBy("__class").agg(F.min(id_col).alias("class_id"), F.count("*").alias("class_size"))
    return labelled.join(named, "__class").select(*kept, "class_id", "class_size")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class: the smallest id, and of equal ids the row that was read first.

    Texts travel only to the rows that stay: classes are decided on keys alone.
    """
    keyed = numbered(docs)
    classes = text_classes(keyed, text, threshold)
    node = text_key(F.col(text))
    row = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    first = (keyed.select(node.alias("__node"), row.alias("__first"))
             .groupBy("__node").agg(F.min("__first").alias("__first"))
             .join(classes.withColumnsRenamed({"node": "__node", "component": "__class"}), "__node", "left")
             .groupBy(F.coalesce("__class", "__node").alias("__class")).agg(F.min("__first").alias("__first"))
             .select(F.col("__first.row").alias("__row")))
    gone = reliable_checkpoint(keyed.select("__row").join(first, "__row", "left_anti"))
    # Only rows that share a slot with one that goes are looked up; the rest stay where they are.
    near = slots_of(gone, "__row")
    clear = keyed.join(near, slot("__row") == F.col("slot"), "left_anti")
    asked = keyed.join(near, slot("__row") == F.col("slot"), "left_semi").join(gone, "__row", "left_anti")
    return clear.unionByName(asked).drop("__row")
