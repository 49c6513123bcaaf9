"""Spelling variants against all pairs of small vocabularies."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ab", "a", "é", "ba", "bb"], k=rng.randint(4, 12))) for _ in range(count)]
    return words + [w[:k] + w[k + 1:] for w in words[::3] for k in (0, len(w) // 2)] + ["a" * 80, "a" * 81, "b" + "a" * 80, "a" * 40 + "b" + "a" * 40]


@settings(max_examples=150, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 2), st.text("abc", min_size=0, max_size=5)), min_size=1, max_size=60))
def test_machines_accept_all_near_words(words):
    # Words end with a letter of their own, as filed ones do.
    rows = sorted((start, w + ".") for start, w in words)
    letters = np.zeros((len(rows), 6), np.uint32)
    for k, (_, w) in enumerate(rows):
        letters[k, :len(w)] = [ord(c) for c in w]
    order = np.lexsort((*letters.T[::-1], np.array([s for s, _ in rows])))
    rows = [rows[k] for k in order]
    found = [tuple(sorted(p)) for p in zip(*(x.tolist() for x in spelling.near_words(np.array([s for s, _ in rows]), letters[order])))]
    want = [(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows)) if rows[i][0] == rows[j][0] and near(rows[i][1], rows[j][1])]
    assert sorted(found) == want


@pytest.mark.parametrize("crowd", [spelling.CROWD, 4])
def test_variants_match_all_pairs(spark, crowd):
    rng = random.Random(5)
    given = [w for w in made_up_words(3, 250) for _ in range(rng.choice([1, 2, 3, 25, 300]))]
    given += ["zzabcdefg"] * 2 + ["zzabcdefh"] * 30 + ["zzabcdehh"] * 400
    table = spark.createDataFrame([(w, 1) for w in given] + [(None, 1), ("", 1)], "word string, n int")
    got = {r["word"]: r.asDict() for r in spelling.spelling_variants(table.repartition(3), crowd=crowd).collect()}
    n = {w: k for w, k in Counter(given).items() if k >= 2 and len(w) >= 7}
    assert got.keys() == n.keys()
    form = {}
    for w in n:
        close = [v for v in n if near(w, v)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"], got[w]["form_n"]) == (n[w], len(close), form[w], n.get(form[w]))
    assert any(form[v] for v in form.values() if v)
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert got[w]["root"] == root


def test_runs_of_letters(spark):
    table = spark.createDataFrame([(1, "Ab-ÀÉ×x9 naïve"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.word_runs(table).collect()] == [(1, "ab"), (1, "ÀÉ×x"), (1, "naïve")]
    assert spelling.spelling_variants(spelling.word_runs(table.limit(0))).count() == 0
