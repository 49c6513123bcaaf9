"""The whole corpus pipeline on a small made-up table."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, syllables: str) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(120))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_clean_documents_go_through_and_copies_go(spark, tmp_path):
    rows = [(i, prose(i, "ka lo mi ter" if i % 2 else "sun el vor ix"), ["xa", "xb"][i % 2], f"s{i % 3}") for i in range(30)]
    rows += [(100 + i, text, lang, source) for i, text, lang, source in rows[:5]] + [(200, None, None, None), (201, "", "xa", "s0"), (202, "12 ½", None, "s1")]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The mix may leave some documents out, but none that an earlier stage removed comes back.
    assert kept and kept <= set(range(30))
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language ID"
