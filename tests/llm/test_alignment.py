"""Token alignment against a plain version: group by group, link by link."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import alignment


@pytest.fixture(scope="module")
def folder():
    held = os.environ.get("TOKENIZER_DIR")
    if not held:
        pytest.skip("TOKENIZER_DIR is not set")
    return held


@pytest.fixture(scope="module")
def expected(folder):
    """What each of a list of texts must give, from the two libraries and plain loops."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_letters()

    def groups(text):
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a.ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            return []
        found, i, j = [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            i, j = i + 1, j + 1
            size = lambda side: sum(len(t) for _, t in side)
            while size(left) != size(right):
                if size(left) < size(right):
                    left.append(a[i])
                    i += 1
                else:
                    right.append(b[j])
                    j += 1
            found.append(([k for k, _ in left], [k for k, _ in right]))
        return found

    def rows(texts):
        each = [groups(t) for t in texts]
        links = [[(x, y) for left, right in found for x in left for y in right] for found in each]
        count = Counter(pair for found in links for pair in set(found))
        most = {}
        for (x, _), n in count.items():
            most[x] = max(most.get(x, 0), n)
        digest = lambda found: hashlib.sha256(";".join(
            ",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found).encode()).hexdigest()
        return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found), sum(count[p] == most[p[0]] for p in found),
                 sum(count[p] for p in found), digest(g) if g else "") for g, found in zip(each, links)]
    return rows


TEXTS = ["An ordinary sentence, with 12 words.", "An ordinary sentence, with 12 words.", None, "", " ", "  two  spaces ", "é" * 50,
         "▁ a space mark", "a<|endoftext|>b <s> </s>", "日本語のテキスト 🎉🎉", "tab\tand\r\nlines\n\n\n", "\0\x01", "naïve œuvre " * 400,
         "a" * 3001, "ab " * 2000, "x", "aaaaaaaaaaaaaaaab" * 9]


@pytest.mark.parametrize("most", [alignment.FREQUENT_PAIRS, 40, 0])
def test_matches_plain_version(spark, folder, expected, most):
    table = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pairs string, extra int")
    out = alignment.link_tokens(table.repartition(3), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", most=most)
    rows = sorted(out.collect(), key=lambda r: r["doc_id"])
    got = [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) for r in rows]
    assert got == expected(TEXTS)
    assert [r["extra"] for r in rows] == [1] * len(TEXTS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300))), min_size=1, max_size=3))
def test_merge_in_pieces_matches_shared_ends(parts):
    # Each part ends at a byte that both sides share.
    a = np.array(sorted(e + 400 * k for k, (x, _) in enumerate(parts) for e in x | {301}))
    b = np.array(sorted(e + 400 * k for k, (_, y) in enumerate(parts) for e in y | {301}))
    shared = np.intersect1d(a, b)
    got_a, got_b = alignment.merge_groups(a, b)
    assert got_a.tolist() == np.searchsorted(shared, a).tolist()
    assert got_b.tolist() == np.searchsorted(shared, b).tolist()


def test_empty_table(spark, tmp_path, folder):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.document_alignment(spark, str(tmp_path), folder).count() == 0
