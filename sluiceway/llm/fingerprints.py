"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
five-word shingles.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct shingles.
A text of one to four words is one shingle; a text without words (or null) has an
empty sketch.  All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.llm.text import bind, window_hashes, words
from sluiceway.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_RANGE = 2.0 ** 64


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The bottom-k sketch of one text."""
    return bind(words(text), lambda w: _smallest(
        F.when(F.size(w).between(1, SHINGLE_WORDS - 1), F.array(F.xxhash64(w)))
        .otherwise(window_hashes(w, SHINGLE_WORDS)), k))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sketched parts."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard likeness of the shingle sets, 0 to 1; two empty sketches are alike."""
    union = merged(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    spread = (F.element_at(a, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / spread)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first part's shingles that the second holds; 1 for an empty first part."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as one string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, key: str, carried: list[str], chunks: int) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending ``key``; the first follows the last.

    Null keys come last, and rows with equal keys follow each other by the carried
    columns.  Rows are dealt into ranges of the key, one window partition each, and
    the head of a range is also sent to the range before it, where it comes last.
    So rows are shuffled once and no task sees more than a range.
    """
    shares = [i / chunks for i in range(1, chunks)]
    cuts = sorted(set(docs.stat.approxQuantile(key, shares, 0.1 / chunks) if shares else []), reverse=True)
    # A key's range is the number of cuts above it.
    at = F.when(F.col(key).isNull(), F.lit(len(cuts) + 1)).otherwise(
        F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<double>"), lambda cut: cut > F.col(key))))
    # At most ``chunks`` + 1 rows.
    heads = docs.groupBy(at.alias("at")).agg(F.max(key).alias("head")).orderBy("at").collect()
    if not heads:
        return docs.select("*", *[F.lit(None).cast(docs.schema[c].dataType).alias(f"next_{c}") for c in carried])
    before = [(r["head"], heads[i - 1]["at"]) for i, r in enumerate(heads)]
    guests = F.broadcast(docs.sparkSession.createDataFrame(
        before, f"__head {docs.schema[key].dataType.simpleString()}, __before int"))
    dealt = (docs.withColumn("__at", at).join(guests, F.col(key).eqNullSafe(F.col("__head")), "left")
             .withColumn("__to", F.explode(F.array_compact(F.array(
                 F.struct(F.col("__at").alias("at"), F.lit(False).alias("guest")),
                 F.when(F.col("__before").isNotNull(), F.struct(F.col("__before").alias("at"), F.lit(True).alias("guest"))))))))
    order = Window.partitionBy("__to.at").orderBy("__to.guest", F.desc_nulls_last(key), *carried)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried})
            .where(~F.col("__to.guest")).drop("__at", "__to", "__head", "__before"))


def edited_fingerprints(docs: DataFrame, k: int = SKETCH_SIZE, chunks: int | None = None) -> DataFrame:
    """Fingerprint each text, the next document's, and an edit that mixes the two.

    The edit replaces the last half of a text by as much of the next document's
    beginning.  ``near_edited`` and ``near_next`` show how likeness falls with it.
    """
    chunks = chunks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    linked = with_next(own.withColumn("sketch", sketch(F.col("text"), k)), "doc_id", ["text", "sketch"], chunks)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    both = linked.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited"), k))
    return both.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"),
        distinct_shingles(F.col("sketch"), k).alias("distinct_shingles"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and of the next document."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
