"""Spelling variants: words that differ by one letter, and the usual form of each rare one.

Near words are found by composing finite-state machines: the minimised acceptor of a
vocabulary, a transducer that inserts, deletes or replaces one letter, and the acceptor
again.  Up to the edit both acceptors are in the same state; from there on they must read
the same letters, and every pair of states that does so is visited once.

The vocabulary is partitioned by initial state: an edit lies in one of a few windows of a
word, so words are filed by all that stands outside each window, and the machines only
read the window.  Where too many words share an initial state, its windows are cut down to
two letters, of which there are only so many.

Each pair is found once: an edit within a run of equal letters counts at the run's end.
Repeated words are one word.  Null words and empty tables give nothing.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.session import scratch_path, ship_package

LETTERS = r"A-Za-z\x{C0}-\x{FF}"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words have half of their letters outside a window, and windows at most 16.
WIDEST = 16
# An initial state of more words is cut down to windows of two letters.
CROWD = 1 << 14
# Words composed at once.
COMPOSED = 1 << 16
# A form occurs so many times as often as its variant, so no chain of forms is longer than 19.
USUAL = 10
END = "."
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_runs(docs: DataFrame, text: str = "text", least: int = 1) -> DataFrame:
    """Replace ``text`` by ``word``: one row per run of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(F.col(text), CAPITALS, SMALL), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Acceptor:
    """The minimised acceptor of sorted ``letters`` (one row per word, padded with 0), one initial state per ``start``.

    ``node`` arrays describe the trie: each node's state and first word.  ``arc`` arrays are sorted by state
    and letter; ``skipped`` tells how many words of the state come before those of the arc.
    """

    def __init__(self, start: np.ndarray, letters: np.ndarray):
        size = (letters > 0).sum(1)
        rows = np.arange(len(start))
        # Nodes by depth: the words that agree so far.
        changed = np.append(True, start[1:] != start[:-1])
        firsts, owners = [], []
        for depth in range(letters.shape[1] + 1):
            first = np.flatnonzero(changed & (size >= depth))
            firsts.append(first)
            owners.append(np.searchsorted(first, rows, "right") - 1)
            if depth < letters.shape[1]:
                changed = changed | np.append(True, letters[1:, depth] != letters[:-1, depth])
        offset = np.cumsum([0, *map(len, firsts)])
        self.first = np.concatenate(firsts)
        language = np.zeros(offset[-1], np.uint64)
        arcs = []
        for depth in reversed(range(len(firsts))):
            ends = firsts[depth][size[firsts[depth]] == depth]
            language[offset[depth] + owners[depth][ends]] += np.uint64(1)
            if depth + 1 < len(firsts):
                child = firsts[depth + 1]
                node = offset[depth] + owners[depth][child]
                letter = letters[child, depth].astype(np.int64)
                target = offset[depth + 1] + np.arange(len(child))
                np.add.at(language, node, _mix(_mix(language[target]) + letter.astype(np.uint64)))
                arcs.append((node, letter, target))
        # States that accept the same endings are one.
        _, chosen, self.state = np.unique(language, return_index=True, return_inverse=True)
        self.node, self.letter, self.target = (np.concatenate(x) for x in zip(*arcs))
        order = np.lexsort((self.letter, self.node))
        self.node, self.letter, self.target = self.node[order], self.letter[order], self.target[order]
        self.final = np.zeros(len(chosen), bool)
        ended = size[self.first] == np.repeat(np.arange(len(firsts)), np.diff(offset))
        self.final[self.state[ended]] = True
        kept = np.flatnonzero(chosen[self.state[self.node]] == self.node)
        kept = kept[np.lexsort((self.letter[kept], self.state[self.node[kept]]))]
        state = self.state[self.node[kept]]
        self.key = state << 21 | self.letter[kept]
        self.to = self.state[self.target[kept]]
        self.skipped = self.first[self.target[kept]] - self.first[self.node[kept]]
        self.begin = np.searchsorted(state, np.arange(len(chosen) + 1))


def _spread(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the runs that start at ``begin``, and the run of each."""
    run = np.repeat(np.arange(len(count)), count)
    return np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + begin[run], run


def _edits(m: Acceptor) -> tuple[np.ndarray, ...]:
    """(state, state, word, word) after every first difference of one letter between two words."""
    first, last = np.searchsorted(m.node, np.arange(len(m.first))), np.searchsorted(m.node, np.arange(len(m.first)), "right")
    # Replaced: two arcs of one node.
    other, arc = _spread(np.arange(len(m.node)) + 1, last[m.node] - np.arange(len(m.node)) - 1)
    one, two = m.target[arc], m.target[other]
    found = [(m.state[one], m.state[two], m.first[one], m.first[two])]
    # Deleted: one word reads an arc more, then both go on by a letter that this arc doesn't have.
    step, arc = _spread(first[m.target], last[m.target] - first[m.target])
    keys = m.node << 21 | m.letter
    wanted = m.node[arc] << 21 | m.letter[step]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    both = (keys[at] == wanted) & (m.letter[step] != m.letter[arc])
    one, two = m.target[step[both]], m.target[at[both]]
    found.append((m.state[one], m.state[two], m.first[one], m.first[two]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _common(m: Acceptor, pair: np.ndarray) -> tuple[np.ndarray, ...]:
    """(index of pair, pair after it, arc, arc) for every letter that both states of a ``pair`` read."""
    one, two = pair // len(m.final), pair % len(m.final)
    arc, of = _spread(m.begin[one], m.begin[one + 1] - m.begin[one])
    wanted = two[of] << 21 | m.key[arc] & (1 << 21) - 1
    at = np.minimum(np.searchsorted(m.key, wanted), len(m.key) - 1)
    both = m.key[at] == wanted
    arc, at, of = arc[both], at[both], of[both]
    return of, m.to[arc] * len(m.final) + m.to[at], arc, at


def near_words(start: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one ``start`` whose letters differ by one edit; rows are sorted and distinct."""
    m = Acceptor(start, letters)
    one, two, word, other = _edits(m)
    size = len(m.final)
    pair = one * size + two
    # Forward: every pair of states that the composed machine can reach, once.
    seen = np.unique(pair)
    steps, new = [], seen
    while len(new):
        of, after, _, _ = _common(m, new)
        steps.append((new[of], after))
        new = np.setdiff1d(after, seen)
        seen = np.union1d(seen, new)
    # Backward: those from which both words can end.
    alive = m.final[seen // size] & m.final[seen % size]
    before, after = (np.searchsorted(seen, np.concatenate(x)) for x in zip(*steps)) if steps else (seen, seen)
    while len(before):
        leads = alive[after]
        alive[before[leads]] = True
        before, after = before[~leads], after[~leads]
        if not leads.any():
            break
    found = []
    while len(pair):
        held = alive[np.searchsorted(seen, pair)]
        pair, word, other = pair[held], word[held], other[held]
        done = m.final[pair // size] & m.final[pair % size]
        found.append((word[done], other[done]))
        of, pair, arc, at = _common(m, pair)
        word, other = word[of] + m.skipped[arc], other[of] + m.skipped[at]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _file(rows: DataFrame, width) -> DataFrame:
    """File ``rows`` (state, size, rest, word, n) by what stands outside each window of ``width`` letters.

    ``size`` is the length of the longer words of a group; ``rest`` may have one letter less.  The last
    letter of ``rest`` stands behind the window.
    """
    begin, end = F.col("__k") * width, F.least(F.col("size") - 1, (F.col("__k") + 1) * width)
    stop = end - F.col("size") + F.length("rest")
    windows = F.sequence(F.lit(0), F.ceil((F.col("size") - 1) / width).cast("int") - 1)
    return rows.withColumn("__k", F.explode(windows)).select(
        F.xxhash64("state", "size", "__k", F.substring("rest", F.lit(1), begin), F.substring("rest", stop + 1, F.length("rest"))).alias("state"),
        (end - begin + 1).alias("size"), F.substring("rest", begin + 1, stop - begin + 1).alias("rest"), "word", "n")


def filed_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``words`` (word, n) under each initial state, with the letters read from there."""
    # Words meet those of their own length and those with a letter less.
    sizes = F.explode(F.array(F.length("word") + 1, F.length("word") + 2))
    whole = words.select(F.lit(0).cast("bigint").alias("state"), sizes.alias("size"), F.concat("word", F.lit(END)).alias("rest"), "word", "n")
    half = F.least(F.lit(WIDEST), F.ceil((F.col("size") - 1) / 2).cast("int"))
    filed = _file(whole, half)
    crowded = filed.groupBy("state").count().where(F.col("count") > crowd).select("state")
    return filed.join(crowded, "state", "left_anti").unionByName(_file(filed.join(crowded, "state", "left_semi"), F.lit(2)))


def near_pairs(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(word, near, near_n): both directions of every pair of ``words`` (word, n) at one edit; words are distinct."""
    ship_package(words.sparkSession)

    def composed(rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["rest"].str.len().to_numpy()
        letters = np.zeros((len(rows), length.max()), np.uint32)
        letters[np.arange(letters.shape[1]) < length[:, None]] = np.frombuffer("".join(rows["rest"]).encode("utf-32-le"), np.uint32)
        state = rows["state"].to_numpy()
        order = np.lexsort((*letters.T[::-1], state))
        one, two = (order[x] for x in near_words(state[order], letters[order]))
        # Two words that are both a letter short meet under their own length.
        short = (length < rows["size"]).to_numpy()
        kept = ~(short[one] & short[two])
        one, two = np.concatenate([one[kept], two[kept]]), np.concatenate([two[kept], one[kept]])
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"word": word[one], "near": word[two], "near_n": n[two]})

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= COMPOSED:
                # Words of one initial state come together, so all but the last state's are complete.
                rows = pd.concat(held)
                last = rows["state"] == rows["state"].iloc[-1]
                held, count = [rows[last]], int(last.sum())
                rows = rows[~last]
                yield composed(rows[rows["state"].duplicated(keep=False)])
        if count:
            rows = pd.concat(held)
            yield composed(rows[rows["state"].duplicated(keep=False)])

    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (filed_words(words, crowd).repartition(partitions, "state").sortWithinPartitions("state")
             .mapInPandas(compose, "word string, near string, near_n bigint"))
    # Initial states are told apart by hashes; this rules out that two were taken for one.
    return found.where(F.levenshtein("word", "near", 1) == 1)


def spelling_variants(occurrences: DataFrame, word: str = "word", letters: int = 7, least: int = 2, crowd: int = CROWD) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word of ``occurrences`` (one row each) that is long and frequent enough.

    ``form`` is the most frequent near word, if it occurs at least ``USUAL`` times as often; ``root`` follows forms to the last.
    """
    spark = occurrences.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, f"spelling/{name}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    words = written(occurrences.where(F.length(word) >= letters).groupBy(F.col(word).alias("word"))
                    .agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    # Strings compare by their bytes, which is code-point order.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near")))
    near = near_pairs(words, crowd).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= USUAL * F.col("n")
    judged = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    roots = judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        # Each round doubles the steps followed.
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        joined = written(roots.join(after, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("after", "root").alias("root"))
        if joined.where(F.col("after").isNotNull()).isEmpty():
            break
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
