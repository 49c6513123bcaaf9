"""Sampled encoding of texts into pieces of a SentencePiece vocabulary, and decoding.

A text has many segmentations.  Each has a probability under a unigram model of the
pieces, and several distinct ones are drawn without replacement by the Gumbel top-k
trick: every segmentation gets its log-probability plus a Gumbel draw, and the
largest win.  An A-star search finds them without listing the others.  It keeps sets
of segmentations, each with the exact maximum of its perturbed values; it takes the
best set, draws its winner, and splits the rest by the first word cut differently.

Draws are seeded by the row's key, so a repeated task gives the same result.  Every
sample has its log-probability and the log of its probability to be included.

White space becomes part of the pieces, and characters outside the vocabulary become
bytes, so decoding gives back the exact text.  Null and empty texts have one empty
segmentation.  Words are drawn one after the other, so a very long text only takes
time in proportion to its length.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import struct
from array import array
from bisect import bisect_right
from itertools import accumulate
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import ship_package
from sluiceway.sources.tables import read_table

SPACE = "▁"
SAMPLES = 2
# A unit is a run of letters or of signs with the spaces before it; longer ones are cut, which bounds the lattice.
UNIT = re.compile(r" {0,8}(?:\w{1,64}|[^\w ]{1,64})| {1,64}")
LEAST_MASS = 1e-7
# Letters are code points; one that no text can hold marks the end of a unit.
LETTER_BITS = 21
UNIT_END = (1 << LETTER_BITS) - 1
EDGE = np.dtype([("chance", "f8"), ("log", "f8"), ("piece", "i4"), ("next", "i4")])
EDGE_FIELDS = "=ddii"


class Vocabulary:
    """Pieces with ids and log-probabilities; ranked vocabularies get those of Zipf's law."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in ids}
        if min(scores.values()) < -1000:
            total = math.log(sum(1 / (10 - s) for s in scores.values()))
            scores = {i: -math.log(10 - s) - total for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (i, scores[i]) for i in ids if not model.is_byte(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        # A space mark in the text itself must stay apart from a space.
        self.pieces = {p.replace(SPACE, " "): (i, log) for p, (i, log) in self.pieces.items()}
        self.byte_log = min(scores.values()) - 2.0
        # A tree of the beginnings of all pieces: each step leads from one by a letter to the next.
        places = {"": 0}
        for piece in self.pieces:
            for n in range(1, len(piece) + 1):
                places.setdefault(piece[:n], len(places))
        steps = np.array([places[p[:-1]] << LETTER_BITS | ord(p[-1]) for p in places if p], np.int64)
        order = np.argsort(steps)
        self.steps, self.step_to = steps[order], order + 1
        ends = [self.pieces.get(p, (-1, 0.0)) for p in places]
        self.piece_at, self.log_at = np.array([i for i, _ in ends], np.int32), np.array([log for _, log in ends])
        self.byte_ids = np.array([self.bytes.get(b, -1) for b in range(256)], np.int32)
        content = {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        every = [content.get(i, b"") for i in range(model.get_piece_size())]
        self.content, self.sizes = np.frombuffer(b"".join(every), np.uint8), np.array([len(c) for c in every])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> bytes:
        """What the pieces ``ids`` hold, one after the other."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.begins[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.content[shift + np.arange(len(shift))].tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return self.spell(np.asarray(ids, np.int64)).decode("utf-8", "surrogatepass")[1:]


class Lattices(dict):
    """Lattices of units, in a table that all units share.  As a mapping it numbers the units seen so far.

    A node stands for what is left of a unit.  Its edges lie together and carry cumulative
    probabilities, likely ones first: the chance of a piece times that of all segmentations
    behind it.  So a random walk draws whole segmentations.  New units are gathered from
    several texts and get their lattices together.
    """

    MOST = 3 << 17
    BUILT_AT_ONCE = 1 << 12

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.clear()
        # Units without a lattice yet.
        self.waiting: list[str] = []
        # Per unit: its first edge, and the log of the sum over all its segmentations.
        self.first, self.whole = array("q"), array("d")
        # Per edge: cumulative probability (1 for a node's last), log-probability, piece, first edge of the next node (-1: the end).
        self.edges = bytearray()

    def __missing__(self, unit: str) -> int:
        self.waiting.append(unit)
        number = self[unit] = len(self)
        return number

    def read(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The numbers of the units of each text; null and empty texts have none."""
        if len(self) > self.MOST:
            self.forget()
        units = [np.fromiter(map(self.__getitem__, UNIT.findall(" " + t)), np.int64) if t else np.empty(0, np.int64) for t in texts]
        for at in range(0, len(self.waiting), self.BUILT_AT_ONCE):
            self._build(self.waiting[at:at + self.BUILT_AT_ONCE])
        self.waiting = []
        return units

    def _pieces(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(from, to, piece, log-probability) of all pieces found in ``letters``, by their first letter."""
        vocabulary, found = self.vocabulary, []
        start = end = np.arange(len(letters))
        state = np.zeros(len(letters), np.int64)
        while len(start):
            step = state << LETTER_BITS | letters[end]
            spot = np.minimum(np.searchsorted(vocabulary.steps, step), len(vocabulary.steps) - 1)
            known = np.flatnonzero(vocabulary.steps[spot] == step)
            start, end, state = start[known], end[known] + 1, vocabulary.step_to[spot[known]]
            whole = np.flatnonzero(vocabulary.piece_at[state] >= 0)
            found.append((start[whole], end[whole], vocabulary.piece_at[state[whole]], vocabulary.log_at[state[whole]]))
        # A letter that is no piece becomes bytes; this edge has the first of them.
        odd = np.ones(len(letters), bool)
        odd[found[0][0]] = False
        odd = np.flatnonzero(odd & (letters != UNIT_END))
        size = 1 + (letters[odd] >= 0x80) + (letters[odd] >= 0x800) + (letters[odd] >= 0x10000)
        found.append((odd, odd + 1, np.full(len(odd), -1, np.int32), vocabulary.byte_log * size))
        start, end, piece, log = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order], end[order], piece[order], log[order]

    def _build(self, units: list[str]) -> None:
        """Add the lattices of ``units``, with a node per letter."""
        sizes = np.fromiter(map(len, units), np.int64, len(units)) + 1
        last = np.cumsum(sizes) - 1
        letters = np.frombuffer(("\0".join(units) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letters[last] = UNIT_END
        start, end, piece, log = self._pieces(letters)
        # Sums over all segmentations of what is left, from the last letters of all units to the first.
        left = (np.repeat(last, sizes) - np.arange(len(letters))).astype(np.uint8)
        order = np.argsort(left[start], kind="stable")
        sums, weight = np.zeros(len(letters)), np.empty(len(start))
        for edges in np.split(order, np.cumsum(np.bincount(left[start]))[:-1]):
            if len(edges):
                at = start[edges]
                weight[edges] = own = np.exp(log[edges] + sums[end[edges]] - sums[at + 1])
                heads = np.flatnonzero(np.diff(at, prepend=-1))
                at = at[heads]
                sums[at] = sums[at + 1] + np.log(np.add.reduceat(own, heads))

        counts = np.bincount(start, minlength=len(letters))
        after = np.cumsum(counts)
        first = after - counts
        order = np.argsort(-weight, kind="stable")
        # Small numbers sort faster.
        order = order[np.argsort(start[order].astype(np.min_scalar_type(len(letters))), kind="stable")]
        end, piece, log, chance = end[order], piece[order], log[order], weight[order]
        for rank in range(1, counts.max()):
            more = first[counts > rank] + rank
            chance[more] += chance[more - 1]
        chance /= chance[after[start] - 1]
        known = len(self.edges) // EDGE.itemsize
        goal = np.where(letters[end] == UNIT_END, -1, known + first[end])
        # The other bytes of a character follow as nodes with one edge each.
        odd = np.flatnonzero(piece < 0)
        characters = [chr(c).encode("utf-8", "surrogatepass") for c in letters[start[odd]].tolist()]
        raw = self.vocabulary.byte_ids[np.frombuffer(b"".join(characters), np.uint8)]
        lengths = np.fromiter(map(len, characters), np.int64, len(characters))
        heads = np.cumsum(lengths) - lengths
        chain = known + len(start) + np.arange(len(raw)) - np.repeat(np.arange(len(odd)), lengths)
        chain[heads + lengths - 1] = goal[odd]
        piece[odd], goal[odd] = raw[heads], chain[heads]
        raw, chain = np.delete(raw, heads), np.delete(chain, heads)

        added = np.empty(len(start) + len(raw), EDGE)
        for name, found, rest in (("chance", chance, 1.0), ("log", log, 0.0), ("piece", piece, raw), ("next", goal, chain)):
            added[name][:len(start)], added[name][len(start):] = found, rest
        self.edges += added.tobytes()
        roots = last + 1 - sizes
        self.first.frombytes((known + first[roots]).tobytes())
        self.whole.frombytes(sums[roots].tobytes())

    def walk(self, texts: list[np.ndarray], rngs: list[np.random.Generator]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """One random segmentation per text: its pieces, where those of each unit begin (and the last end), and log-probabilities by unit.

        All texts take their steps together, and each draws from its own generator.
        """
        bounds = np.cumsum([0] + [len(units) for units in texts])
        if not bounds[-1]:
            return [(np.empty(0, np.int32), np.zeros(1, np.int64), np.zeros(0)) for _ in texts]
        units, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), np.diff(bounds))
        edges = np.frombuffer(self.edges, EDGE)
        chance = edges["chance"]
        at, edge, logs = np.arange(len(units)), np.frombuffer(self.first, np.int64)[units], -np.frombuffer(self.whole)[units]
        steps, lengths = [], np.zeros(len(units), np.int64)
        while len(at):
            drawn = np.concatenate([rngs[i].random(n) for i, n in enumerate(np.bincount(owner[at]).tolist()) if n])
            missed = np.flatnonzero(chance[edge] <= drawn)
            while len(missed):
                edge[missed] += 1
                missed = missed[chance[edge[missed]] <= drawn[missed]]
            taken = edges.take(edge)
            steps.append((at, taken["piece"]))
            logs[at] += taken["log"]
            lengths[at] += 1
            going = np.flatnonzero(taken["next"] >= 0)
            at, edge = at[going], taken["next"][going].astype(np.int64)
        begins = np.append(0, np.cumsum(lengths))
        pieces = np.empty(begins[-1], np.int32)
        for step, (at, found) in enumerate(steps):
            pieces[begins[at] + step] = found
        return [(pieces[begins[a]:begins[b]], begins[a:b + 1] - begins[a], logs[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def walk_apart(self, unit: int, barred: list[np.ndarray], rng: np.random.Generator) -> tuple[np.ndarray, float]:
        """One random segmentation of a unit that is none of ``barred``, and its log-probability."""
        def choices(edge: int) -> list[tuple[float, float, int, int]]:
            """(probability, log-probability, piece, next) of a node's edges."""
            found, before = [], 0.0
            while before < 1:
                chance, log, piece, after = struct.unpack_from(EDGE_FIELDS, self.edges, edge * EDGE.itemsize)
                found.append((chance - before, log, piece, after))
                before, edge = chance, edge + 1
            return found

        # Per barred path that agrees so far: its pieces, and the probability of its rest from each step on.
        paths = []
        for pieces in barred:
            edge, steps = self.first[unit], []
            for piece in pieces.tolist():
                odds, _, _, edge = next(c for c in choices(edge) if c[2] == piece)
                steps.append(odds)
            paths.append((pieces.tolist(), np.cumprod(steps[::-1])[::-1].tolist()))
        edge, total, taken = self.first[unit], -self.whole[unit], []
        while edge >= 0:
            found, step = choices(edge), len(taken)
            left = list(accumulate(max(0.0, odds - sum(rest[step] for pieces, rest in paths if pieces[step] == piece))
                                   for odds, _, piece, _ in found))
            _, log, piece, edge = found[min(bisect_right(left, rng.random() * left[-1]), len(left) - 1)]
            taken.append(piece)
            total += log
            paths = [p for p in paths if p[0][step] == piece]
        return np.array(taken, np.int32), total


class Draws:
    """The segmentations drawn for one text, and the sets in which the next one may be."""

    def __init__(self, units: np.ndarray, key: int, k: int):
        self.units, self.k, self.rng = units, k, np.random.default_rng(key % (1 << 63))
        # Per sample: pieces, where those of each unit begin, log-probabilities by unit, perturbed value.
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray, float]] = []
        # A set of segmentations: those like sample ``parent`` before unit ``at``, and not in ``barred`` there.
        self.frontier: list[tuple] = []

    def start(self, pieces: np.ndarray, begins: np.ndarray, logs: np.ndarray) -> None:
        self.found.append((pieces, begins, logs, -math.log(-math.log(self.rng.random()))))
        self._split(0, [])

    def follow(self, lattices: Lattices) -> np.ndarray:
        """Take the best set and draw the unit where it differs; the units after that one are still to be drawn."""
        self.taken = _, _, at, barred = heapq.heappop(self.frontier)
        self.other = lattices.walk_apart(int(self.units[at]), [b for b, _ in barred], self.rng)
        return self.units[at + 1:]

    def finish(self, rest: np.ndarray, rest_begins: np.ndarray, rest_logs: np.ndarray) -> None:
        """Add the sample of the set taken last, given what was drawn for its last units."""
        value, parent, at, barred = self.taken
        pieces, begins, logs, _ = self.found[parent]
        other, log = self.other
        self.found.append((np.concatenate([pieces[:begins[at]], other, rest]),
                           np.concatenate([begins[:at + 1], begins[at] + len(other) + rest_begins]),
                           np.concatenate([logs[:at], [log], rest_logs]), -value))
        self._split(at, barred)

    def _split(self, start: int, barred: list) -> None:
        """Queue what the last sample leaves of its set: per unit from ``start``, all that differ there first."""
        pieces, begins, logs, value = self.found[-1]
        before = np.cumsum(logs) - logs
        own = np.exp(logs[start:])
        own[0] += sum(p for _, p in barred)
        mass = 1 - own
        places = np.flatnonzero(mass > LEAST_MASS)
        if not len(places):
            return
        # The largest Gumbel value of each set, none above the sample's own.
        size = before[start + places] + np.log(mass[places])
        top = size - np.log(-np.log(self.rng.random(len(places))) + np.exp(np.minimum(size - value, 700)))
        # No more sets than samples still wanted can win.
        best = np.argsort(-top)[:self.k + 1 - len(self.found)]
        for value_at, i in zip(top[best].tolist(), places[best].tolist()):
            at = start + i
            gone = (barred if i == 0 else []) + [(pieces[begins[at]:begins[at + 1]], float(np.exp(logs[at])))]
            heapq.heappush(self.frontier, (-value_at, len(self.found) - 1, at, gone))

    def result(self) -> tuple[list, list, list]:
        """(ids, log-probabilities, log inclusion probabilities), best draw first."""
        if not self.found:
            return [np.empty(0, np.int32)], [0.0], [0.0]
        # The first value that lost is the bar that the samples had to clear.
        bar = -self.frontier[0][0] if self.frontier else -math.inf
        totals = [float(logs.sum()) for _, _, logs, _ in self.found]
        odds = [t - bar for t in totals]
        included = [0.0 if o > 30 else (o if o < -30 else math.log(-math.expm1(-math.exp(o)))) for o in odds]
        return [pieces for pieces, _, _, _ in self.found], totals, included


def draw_segmentations(lattices: Lattices, texts: Iterable[str | None], keys: Iterable[int], k: int) -> list[tuple[list, list, list]]:
    """Per text (ids, log-probabilities, log inclusion probabilities) of up to ``k`` distinct segmentations, best draw first."""
    draws = [Draws(units, key, k) for units, key in zip(lattices.read(texts), keys)]
    going = [d for d in draws if len(d.units)]
    for one, drawn in zip(going, lattices.walk([d.units for d in going], [d.rng for d in going])):
        one.start(*drawn)
    for _ in range(k - 1):
        going = [d for d in going if d.frontier]
        for one, drawn in zip(going, lattices.walk([d.follow(lattices) for d in going], [d.rng for d in going])):
            one.finish(*drawn)
    return [d.result() for d in draws]


def _lists(parts: list, values: pa.Array | None = None) -> pa.ListArray:
    """One list per part: its own numbers, or as many of ``values``."""
    ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts)) if values is None else values)


def encode_samples(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
                   k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Replace the text by ``samples`` (piece ids), ``log_probs``, ``log_inclusion`` and ``restored``.

    ``restored`` tells whether every sample decodes to the text.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c not in (text, "samples", "log_probs", "log_inclusion", "restored")]
    # The vocabulary has a fixed size.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        lattices = Lattices(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                *kept, texts, seeds = part.columns
                texts = texts.to_pylist()
                found = draw_segmentations(lattices, texts, seeds.to_pylist(), k)
                spelled = [(" " + t).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
                whole = [all(vocabulary.spell(ids) == t for ids in f[0]) for f, t in zip(found, spelled)]
                samples = _lists([f[0] for f in found], _lists([ids for f in found for ids in f[0]]))
                yield pa.RecordBatch.from_arrays([*kept, samples, *(_lists([np.array(f[i]) for f in found]) for i in (1, 2)), pa.array(whole)],
                                                 [*own, "samples", "log_probs", "log_inclusion", "restored"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own),
                        "samples array<array<int>>, log_probs array<double>, log_inclusion array<double>, restored boolean"])
    return docs.withColumn("__seed", F.xxhash64(F.lit(seed), key)).select(*own, text, "__seed").mapInArrow(encode, schema)


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """A SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Sampled piece sequences of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_samples(docs, Vocabulary(vocabulary or vocabulary_file()))
