"""Mixing sources to target weights by the cube method.

Every document of a source gets the same expected number of copies, the source's
target over its size.  The whole part is taken outright; the fraction is an
inclusion probability, made 0 or 1 by the cube method: probabilities move along
directions that leave the totals of tokens and of documents unchanged until each
is settled.  So the words taken from a source stay near its target, not only on
average.

Blocks of documents settle side by side and each leaves at most as many open
probabilities as there are totals; the open ones of all blocks meet in new, far
fewer blocks, until one block per source is left, whose last few documents are
settled by a seeded draw (the landing).  A hot source is many blocks.

Texts are read once, for their word counts.  Null texts have no words.  Documents
without words are taken once or not at all at no cost, since their size is 0.
Rows with the same id and text are separate documents; null sources form one
source, ranked last.  An empty table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.llm.text import WHITE_SPACE, numbered
from sluiceway.session import reliable_checkpoint, ship_package
from sluiceway.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
BLOCK_ROWS = 1024
SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters between white space; null has none."""
    spaced = F.translate(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), WHITE_SPACE, " " * 6)
    return F.when(spaced == "", F.lit(0)).otherwise(F.size(F.array_remove(F.split(spaced, " "), ""))).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Targets per source from ``source`` and ``source_size``; one row per source.

    The sources share ``share`` of all sizes by weight; none gets more than ``most``
    times its size, and what it can't take goes to the others by weight.  With
    sources ordered by size per weight, those that reach their limit come first:
    source i does if its limit is below its share of what the sources before it,
    all at their limit, leave over.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.lit(list(weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight.cast("double"))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = most * F.col("source_size")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    ranked = weighed.withColumns({"limit": limit, "level": level, "place": F.row_number().over(by_room)})
    open_level = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)
    return (ranked.withColumn("open", open_level)
            .withColumn("target", F.when(F.col("open").isNull() | (F.col("place") < F.col("open.place")), F.col("limit"))
                        .otherwise(F.col("open.level") * F.col("weight")))
            .select("source", "source_size", "target"))


def settle(p: np.ndarray, totals: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Cube method: move ``p`` to 0 or 1 while the sums ``p @ totals`` stay as they are.

    ``totals`` has one row per unit.  The first open unit is moved until some unit
    is settled, and all other open ones give way as little as the sums allow.  One
    that the others can't make up for is set aside and stays open.  So at most as many
    stay open as there are sums, mostly those that come last.  ``land`` settles these
    too, by a draw.
    """
    p = p.copy()
    is_open = (p > SETTLED) & (p < 1 - SETTLED)
    aside = np.zeros(len(p), bool)
    while True:
        active = np.flatnonzero(is_open & ~aside)
        if not len(active):
            break
        sums, now = totals[active], p[active]
        # The first unit's direction, projected on those in which no sum changes.
        move = -sums @ (np.linalg.pinv(sums.T @ sums, hermitian=True) @ sums[0])
        move[0] += 1
        if move[0] < 1e-9:
            aside[active[0]] = True
            continue
        far = np.abs(move) > 1e-12
        size, room = np.abs(move[far]), now[far]
        ahead = np.where(move[far] > 0, 1 - room, room) / size
        behind = np.where(move[far] > 0, room, 1 - room) / size
        up, down = ahead.min(), behind.min()
        # Drawn so that each unit keeps its probability on average.
        p[active] = now + (up if rng.random() * (up + down) < down else -down) * move
        is_open[active] = (p[active] > SETTLED) & (p[active] < 1 - SETTLED)
    if land:
        p[is_open] = rng.random(is_open.sum()) < p[is_open]
        is_open[:] = False
    return np.where(is_open, p, np.round(p))


def _settle_block(land: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents settle first, so that the last draws concern small ones.
        rows = rows.sort_values(["size", "mark"], ascending=False, kind="stable")
        size = rows["size"].to_numpy(float)
        # Sizes are scaled to the mean so that both totals weigh alike.
        totals = np.column_stack([np.ones(len(rows)), size / max(size.mean(), 1.0)])
        seed = int(rows["mark"].min()) % (1 << 63)
        return rows.assign(p=settle(rows["p"].to_numpy(float), totals, np.random.default_rng(seed), land))
    return run


def balanced_sample(units: DataFrame, group: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Settle ``p`` of every row of ``units`` (``group``, ``mark``, ``size``, ``p``) to 0 or 1.

    ``mark`` is a hash that deals rows into blocks and seeds the draws.  Equal marks
    are possible and only fall into the same block.
    """
    ship_package(units.sparkSession)
    settled, open_rows = None, units
    rows = units.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    while True:
        blocks = max(1, -(-rows // block_rows))
        dealt = open_rows.withColumn("block", F.pmod(F.xxhash64("mark", F.lit(blocks)), F.lit(blocks)))
        done = reliable_checkpoint(dealt.groupBy(group, "block").applyInPandas(
            _settle_block(blocks == 1), dealt.schema).drop("block"))
        if blocks == 1:
            return done if settled is None else settled.unionByName(done)
        closed = F.col("p").isin(0.0, 1.0)
        settled = done.where(closed) if settled is None else settled.unionByName(done.where(closed))
        open_rows = done.where(~closed)
        # Each block left at most one open row per total.
        rows = min(rows - 1, 2 * blocks)


def mix(docs: DataFrame, keep: list[str], seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to the columns in ``keep``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Equal input gives equal
    results, whatever the order of the rows.
    """
    sized = reliable_checkpoint(docs.select(
        *keep, F.col("source").alias("__source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark")))
    per_source = sized.groupBy(F.col("__source").alias("source")).agg(F.sum("size").alias("source_size"))
    # Sources are few next to documents: the table of targets joins as a side of its own.
    targets = reliable_checkpoint(source_targets(per_source))
    rated = (sized.join(targets.withColumnRenamed("source", "__of"), F.col("__source").eqNullSafe(F.col("__of")), "left").drop("__of")
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("whole", F.floor("rate")))
    units = rated.withColumn("p", F.col("rate") - F.col("whole"))
    chosen = balanced_sample(units, "__source")
    return (chosen.withColumn("copies", (F.col("whole") + F.col("p")).cast("bigint"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("__source", "mark", "p", "rate", "whole"))


def take_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it.

    Only row numbers go through the sampling; the rows meet their number of copies
    in one join.
    """
    rows = numbered(docs)
    copies = mix(rows, ["__row"], seed).where("copies > 0").select("__row", "copies")
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return rows.join(copies, "__row").withColumn("__copy", repeated).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, under the default weights."""
    docs = read_table(spark, folder, "documents")
    return mix(docs, ["doc_id"]).select("doc_id", "size", "source_size", "target", "taken", "copies")
