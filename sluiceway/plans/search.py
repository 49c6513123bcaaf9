"""A search index over documents: which of them hold a word, and how much it says about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import reliable_checkpoint, scratch_path
from sluiceway.sources.tables import read_table

# Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
SHARDS = 64
# Bytes of text whose words one task counts.  Its table of counts takes some 20 times as much memory.
TASK_TEXT = 8 << 20
ENTRY = "word string, doc_id bigint, occurrences bigint, weight double"


def _shard(word: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", tasks: int | None = None) -> DataFrame:
    """(word, doc_id, occurrences).  Texts are dealt by document, so that words are counted where they are cut.

    Without a number of ``tasks``, adaptive execution sets it by the size of the compressed texts.
    """
    dealt = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).repartition(*([tasks] if tasks else []), "doc_id")
    words = dealt.select("doc_id", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word"))
    return words.groupBy("word", "doc_id").agg(F.count("*").alias("occurrences"))


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> None:
    """Write the index of ``docs`` to ``path``: word, doc_id, occurrences and weight.

    Words are dealt into folders by hash and sorted within them, so that a lookup opens one
    folder and skips all row groups but those of its word.  A large folder is spread over
    several files.  Null and empty texts count as documents without words.
    """
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_TEXT))
    # Stored, so that both sides of the join are plain shuffles, which adaptive execution can split at frequent words.
    held = reliable_checkpoint(count_words(docs, key, text, tasks))
    spread = reliable_checkpoint(held.groupBy("word").agg(F.count("*").alias("documents")))
    weight = F.col("occurrences") * F.log(F.lit(float(total)) / F.col("documents"))
    entries = held.join(spread, "word").select("word", "doc_id", "occurrences", weight.alias("weight"), _shard(F.col("word"), shards).alias("shard"))
    # Rebalancing splits large folders by size; ranges would take a run of the join just to find their bounds.
    entries.hint("rebalance", "shard").sortWithinPartitions("shard", "word", "doc_id").write.partitionBy("shard").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{ENTRY}, shard int").parquet(path)


def look_up(spark: SparkSession, path: str, word: str, shards: int = SHARDS) -> DataFrame:
    """The entries of one word (lower case); only its folder is read."""
    return read_index(spark, path).where((F.col("shard") == _shard(F.lit(word), shards)) & (F.col("word") == word)).drop("shard")


def document_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every document with its occurrences there and its weight, from a sorted index."""
    path = scratch_path(spark, "document_search_index")
    write_index(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return read_index(spark, path).drop("shard")


DOCUMENT_SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS word FROM documents),
o AS (SELECT word, doc_id, count(*) AS occurrences FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS n FROM o GROUP BY 1)
SELECT o.word, doc_id, occurrences, occurrences * ln((SELECT count(*) FROM documents)::DOUBLE / d.n) AS weight FROM o JOIN d ON d.word = o.word
"""
