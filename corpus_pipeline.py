"""The corpus pipeline: documents in, encoded training text out.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and returns
the documents that go on; ``run`` writes each result as Parquet in the session's
shared folder and hands the reread table to the next stage.

Null and empty texts have no language and go in the first stage; empty tables pass through
all stages.  Of equal documents the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm import language, mixing, near_duplicates, pieces, repeats
from sluiceway.llm.text import bound_batches
from sluiceway.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _columns(docs: DataFrame) -> DataFrame:
    """The columns of documents; others are dropped."""
    bound_batches(docs.sparkSession)
    return docs.select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and label the others with the one found."""
    docs = _columns(docs)
    judged = language.identify_languages(docs, language.learn_languages(docs), keep_text=True)
    return (judged.where(F.col("lang_pred") != language.UNKNOWN)
            .select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", "n_chars"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.keep_first(_columns(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents left without a word go."""
    cut = repeats.remove_repeats(_columns(docs))
    # A cut may fall inside a character; what is left of it goes too.
    left = cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(repeats.readable("kept")))
    return (left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document goes on as often as the mix takes it."""
    return mixing.take_mix(_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into sampled piece sequences."""
    return pieces.encode_samples(_columns(docs), pieces.Vocabulary(pieces.vocabulary_file()))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_class),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
