"""Load a message log into typed tables, one per topic and partitioned by day.

Records that don't parse go to a quarantine table with their place in the log and raw
value.  A record is loaded once, however often it is sent again and wherever the load is
stopped: replays are told by state in the checkpoint, repeated batches by their markers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.plans.topics import classify_signups, parse_located_orders, parse_persons
from sluiceway.streaming.outputs import BatchOutputs
from sluiceway.streaming.runner import foreach_batch, run_available
from sluiceway.streaming.words import distinct_records

PLACE = "partition int, offset bigint"
# Each topic's parser, the test that a parsed record is accepted, and the columns of its table.
TOPICS: dict[str, tuple] = {
    "persons": (parse_persons, F.col, "valid", "name string, gender string, age int"),
    "located_orders": (parse_located_orders, lambda c: ~F.col(c), "corrupt",
                       "oid string, cid int, money double, longitude double, latitude double, ts bigint"),
    "signups": (classify_signups, lambda c: F.col(c) == "ok", "reason", "id bigint, name string, age bigint"),
    "words": (lambda records: records.withColumn("accepted", F.lit(True)), F.col, "accepted", "value string"),
}
REJECTED = "topic string, partition int, offset bigint, value string, day date"


def _accepted(topic: str) -> Column:
    _, test, column, _ = TOPICS[topic]
    return test(column)


def load_topics(records: DataFrame, root: str, checkpoint: str) -> None:
    """Load the stream ``records`` into tables below ``root``; a restart goes on from ``checkpoint``."""
    outputs = BatchOutputs(root)

    def load(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select("topic", "partition", "offset", "value", F.to_date("timestamp").alias("day")).persist()
        # The batch has a partition for each part of the state, however few rows it brings.
        rows = kept.coalesce(batch.sparkSession.sparkContext.defaultParallelism)
        tables, rejected = {}, [rows.where(~F.col("topic").isin(list(TOPICS)))]
        for topic, (parse, _, _, schema) in TOPICS.items():
            parsed = parse(rows.where(F.col("topic") == topic))
            columns = [field.split()[0] for field in schema.split(", ")]
            tables[topic] = parsed.where(_accepted(topic)).select("partition", "offset", *columns, "day")
            rejected.append(parsed.where(~_accepted(topic)).select(rows.columns))
        tables["quarantine"] = reduce(DataFrame.unionByName, rejected)
        try:
            outputs.write(batch.sparkSession, batch_id, tables, by={name: ["day"] for name in tables})
        finally:
            kept.unpersist()

    run_available(foreach_batch(distinct_records(records), load, checkpoint, mode="append"))


def topic_table(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The loaded records of one topic, with ``day``; ``quarantine`` names the rejected ones of all."""
    schema = REJECTED if topic == "quarantine" else f"{PLACE}, {TOPICS[topic][3]}, day date"
    return BatchOutputs(root).read(spark, topic, schema)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected records per topic and day, counted from the tables written."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    loaded = [topic_table(spark, root, topic).select(F.lit(topic).alias("topic"), "day", one.alias("accepted"), none.alias("rejected"))
              for topic in TOPICS]
    rejected = topic_table(spark, root, "quarantine").select("topic", "day", none.alias("accepted"), one.alias("rejected"))
    return (reduce(DataFrame.unionByName, [*loaded, rejected]).groupBy("topic", "day")
            .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))
