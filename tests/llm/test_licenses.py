"""The license scan: phrases against a brute-force search, signatures against sentences that name a license."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import licenses

NAMED = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GPLv2 or later": "gpl-2",
    "the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1": "lgpl-2-1",
    "Affero GPL": "agpl",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Apache License 1.1": "apache-1-1",
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0-1",
    "Mozilla Public License 2.0": "mpl-2",
    "Tous droits réservés.": "all-rights-reserved",
    "Eclipse Public License": "epl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
}
CLEAN = ["Er kommt mit Lizenzen und mit Bus 2", "apache helicopters", "the general public", "cc by", "a mit b license", "open music"]


@pytest.fixture(scope="module")
def rows():
    base = "Under the MIT License. under the mit license; CC BY-NC cc, by nc nc"
    texts = [*NAMED, *CLEAN, base, base, None, "", " .,\n", "x " * 200_000 + base, "Éunder the mit license", "under the MIT licenses"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def found(spark, rows):
    table = spark.createDataFrame([(i, t, "mine", 3) for i, t in rows], "doc_id bigint, text string, licenses string, extra int")
    return {r["doc_id"]: r for r in licenses.scan_licenses(table.repartition(3)).collect()}


def test_phrases_match_brute_force(rows, found):
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((k, label) for label, phrase in licenses.PHRASES.items() for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split())
        assert found[i]["n_words"] == len(words)
        assert sorted((p["first_word"], p["label"]) for p in found[i]["phrases"]) == want


def test_signatures_name_the_license(rows, found):
    for i, text in rows:
        if text in NAMED:
            assert {f["label"] for f in found[i]["licenses"]} == {NAMED[text]}, text
        if text in CLEAN:
            assert found[i]["licenses"] == [], text


def test_findings_never_share_words(spark):
    text = "GNU General Public License version 3 GNU General Public License MIT License Apache License 2.0 " * 3
    row = licenses.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    places = [(f["first_word"], f["first_word"] + f["n_words"]) for f in row["licenses"]]
    assert all(a[1] <= b[0] for a, b in zip(places, places[1:]))
    assert [f["label"] for f in row["licenses"]].count("gpl") == 3


def test_phrases_may_overlap_and_signatures_may_be_given(spark):
    table = spark.createDataFrame([("a b a b a, Zorgl license",)], "text string")
    row = licenses.scan_licenses(table, phrases={"p": "a b a"}, lines="zorgl: zorgl: zorgl {lic}").first()
    assert [p["first_word"] for p in row["phrases"]] == [0, 2]
    assert [f["label"] for f in row["licenses"]] == ["zorgl"]


LINES = [line.split(": ", 2) for line in filter(None, licenses.SIGNATURES.splitlines())]


@settings(max_examples=1000, deadline=None)
@given(st.sampled_from(LINES).flatmap(lambda line: st.tuples(st.just(line), st.from_regex(
    line[2].replace("{v}", "(?:version ?)?").replace("{lic}", "license"), fullmatch=True))))
def test_gate_words_open_their_signature(case):
    (_, gate, _), text = case
    assert set(gate.split()) & set(text.split()), text


def test_documents_query(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r["doc_id"]: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert len(out) == len(rows)
    twice = out[len(NAMED) + len(CLEAN)]
    assert (twice["n_base"], twice["first_word"], twice["last_word"], twice["base_labels"]) == (4, 0, 11, "cc-by-nc,mit")
    clean = out[len(NAMED)]
    assert (clean["n_base"], clean["first_word"], clean["labels"], clean["score"]) == (0, None, "", 0.0)
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert licenses.scan_licenses(empty).count() == 0
